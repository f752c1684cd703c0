SELECT example_id, row_number() OVER stacked AS row_no, (ntile(5) OVER stacked)::INT AS fold, strength
FROM feature_shards
WINDOW stacked AS (ORDER BY shard, example_id)
