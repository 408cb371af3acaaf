"""Where data comes from and goes to: the control table, the lake (bronze
batches and snapshot tables), polling, JDBC reads and the gold catalog."""
