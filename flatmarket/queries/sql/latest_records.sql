SELECT DISTINCT *
FROM mutation_feed
QUALIFY published_at = max(published_at) OVER (PARTITION BY id_mutation)
