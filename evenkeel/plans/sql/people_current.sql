SELECT DISTINCT p.id_card, p.name, p.version, p.updated_at
FROM people p
JOIN (SELECT id_card, max(version) AS v FROM people GROUP BY id_card) m
  ON p.id_card = m.id_card AND p.version = m.v
