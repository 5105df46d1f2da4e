-- department_means
SELECT dept, avg(salary) AS avg_salary FROM employees GROUP BY dept
