SELECT n_name, c_mktsegment, count(DISTINCT c_custkey) AS customer_count,
       count_if(o_custkey IS NULL) AS inactive_count, count(o_custkey) AS order_count,
       sum(o_totalprice) AS total_price, avg(o_totalprice) AS mean_price
FROM customer
LEFT JOIN orders ON o_custkey = c_custkey AND o_orderdate >= TIMESTAMP_NTZ '1998-01-01'
LEFT JOIN nation ON n_nationkey = c_nationkey
GROUP BY n_name, c_mktsegment
