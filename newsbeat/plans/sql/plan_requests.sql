SELECT spec_id, source, name, query,
       strftime(DATE '2026-12-01' - from_days_ago, '%Y-%m-%d') || 'T00:00:00Z' AS published_after,
       strftime(DATE '2026-12-01' - to_days_ago, '%Y-%m-%d') || 'T00:00:00Z' AS published_before,
       max_results
FROM fetch_specs
