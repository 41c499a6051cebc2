SELECT l.rec_id, l.key, t.tag
FROM left_pairs l JOIN (VALUES (9500000, 'first'), (77, 'second')) t(key, tag) ON l.key = t.key
