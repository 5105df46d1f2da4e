-- above_group_mean
SELECT e.emp_id, e.dept, e.salary, m.avg_salary FROM employees e JOIN (SELECT dept, avg(salary) AS avg_salary FROM employees WHERE dept IS NOT NULL GROUP BY dept) m ON e.dept = m.dept AND e.salary > m.avg_salary
