-- uses: bronze
-- Flattened user rows failing a rule, with the failed rules in order.
SELECT * EXCLUDE (date_ok, port_ok),
       list_filter(['valid_partition_date', 'valid_source_port'], lambda r, i: (i = 1 AND NOT date_ok) OR (i = 2 AND NOT port_ok)) AS failed_rules
FROM flat_checked WHERE NOT (date_ok AND port_ok)
