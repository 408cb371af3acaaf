-- Latest version per order line.
SELECT *
FROM lineitem
WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL AND l_shipdate IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY l_orderkey, l_linenumber
    ORDER BY l_shipdate DESC, l_partkey DESC NULLS LAST, l_suppkey DESC NULLS LAST, l_quantity DESC NULLS LAST,
             l_extendedprice DESC NULLS LAST, l_discount DESC NULLS LAST, l_tax DESC NULLS LAST,
             l_returnflag DESC NULLS LAST, l_linestatus DESC NULLS LAST
) = 1
