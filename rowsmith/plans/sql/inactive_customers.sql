-- Customers with no order of any status, as 'last, first' lines in name order.
SELECT c.customer_id, c.customer_lname, c.customer_fname,
       concat(coalesce(c.customer_lname, ''), ', ', coalesce(c.customer_fname, '')) AS line
FROM customers c
LEFT ANTI JOIN (SELECT DISTINCT order_customer_id FROM orders) o
  ON o.order_customer_id = c.customer_id
ORDER BY c.customer_lname, c.customer_fname, c.customer_id
