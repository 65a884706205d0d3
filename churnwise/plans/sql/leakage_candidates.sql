-- Modelling-table columns named like future information, other than the two labels.
SELECT column_name, ordinal_position::INTEGER AS position
FROM (SELECT column_name, row_number() OVER () AS ordinal_position
      FROM (DESCRIBE SELECT * FROM modeling_table))
WHERE (lower(column_name) LIKE 'churn\_%' ESCAPE '\' OR lower(column_name) LIKE 'next\_30d%' ESCAPE '\')
  AND column_name NOT IN ('churn_30d', 'next_30d_revenue')
