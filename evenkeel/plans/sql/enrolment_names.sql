WITH cur AS (
  SELECT DISTINCT p.id_card, p.name FROM people p
  JOIN (SELECT id_card, max(version) AS v FROM people GROUP BY id_card) m
    ON p.id_card = m.id_card AND p.version = m.v
)
SELECT s.id_card, s.school, s.student_no, c.name FROM students s LEFT JOIN cur c ON s.id_card = c.id_card
