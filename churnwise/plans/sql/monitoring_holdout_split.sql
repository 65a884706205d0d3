-- Seeded halves of the modelling table.
SELECT customer_id,
       CASE WHEN ('0x' || substr(md5('holdout:' || customer_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.5
            THEN 'baseline' ELSE 'current' END AS half
FROM modeling_table
