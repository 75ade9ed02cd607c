WITH parts AS (
    SELECT o_orderkey, list(DISTINCT p_type ORDER BY p_type NULLS LAST) AS part_types
    FROM orders
    LEFT JOIN lineitem ON l_orderkey = o_orderkey
    LEFT JOIN part ON p_partkey = l_partkey
    GROUP BY ALL
), flags AS (
    SELECT l_orderkey, l_returnflag,
           list(DISTINCT s_name ORDER BY s_name NULLS LAST) AS names,
           list({'id': s_suppkey, 'name': s_name} ORDER BY s_suppkey NULLS LAST) AS objects
    FROM (
        SELECT DISTINCT l_orderkey, l_returnflag, s_suppkey, s_name
        FROM lineitem
        LEFT JOIN supplier ON s_suppkey = l_suppkey
    )
    GROUP BY ALL
)
SELECT o_orderkey, o_totalprice, part_types,
       any_value(names) FILTER (l_returnflag = 'A') AS accepted_names,
       any_value(names) FILTER (l_returnflag = 'R') AS returned_names,
       any_value(names) FILTER (l_returnflag = 'N') AS open_names,
       any_value(objects) FILTER (l_returnflag = 'A') AS accepted,
       any_value(objects) FILTER (l_returnflag = 'R') AS returned
FROM orders
JOIN parts USING (o_orderkey)
LEFT JOIN flags ON l_orderkey = o_orderkey
GROUP BY ALL
