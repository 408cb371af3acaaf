-- A correct customer history breaks no interval rule.
SELECT * FROM (VALUES ('open_rows', 0::BIGINT), ('gaps', 0::BIGINT), ('empty_intervals', 0::BIGINT),
                      ('duplicate_versions', 0::BIGINT)) t("check", violations)
