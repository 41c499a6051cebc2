SELECT DISTINCT student_no, id_card, school FROM students s
WHERE NOT EXISTS (SELECT 1 FROM people p WHERE p.id_card = s.id_card)
