-- rank_within
SELECT emp_id, CAST(dense_rank() OVER (PARTITION BY dept ORDER BY salary DESC NULLS LAST) AS INTEGER) AS rank FROM employees
