SELECT school, count(*) AS n_rows, count(DISTINCT student_no) AS n_students FROM students GROUP BY school
