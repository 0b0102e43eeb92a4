-- Per declared view and check, the offending specification rows (DuckDB).
WITH s AS (SELECT * FROM feature_specs),
v AS (
  SELECT view_name, count(*) AS feature_count,
         count(*) FILTER (WHERE feature_name IS NULL OR trim(feature_name) = '') AS missing_name,
         count(*) FILTER (WHERE value_type IS NULL OR value_type NOT IN ('DOUBLE', 'INT64', 'STRING')) AS unknown_type,
         count(*) FILTER (WHERE entity_name IS NULL OR trim(entity_name) = '' OR join_key IS NULL OR trim(join_key) = ''
                          OR source_table IS NULL OR trim(source_table) = ''
                          OR timestamp_field IS NULL OR trim(timestamp_field) = '') AS missing_source,
         count(*) FILTER (WHERE ttl_days IS NULL OR ttl_days <= 0) AS bad_ttl
  FROM s GROUP BY view_name
),
d AS (SELECT view_name, CAST(sum(c - 1) AS BIGINT) AS duplicate_feature
      FROM (SELECT view_name, feature_name, count(*) AS c FROM s GROUP BY view_name, feature_name) GROUP BY view_name),
combos AS (SELECT view_name, entity_name, join_key, source_table, timestamp_field, ttl_days, domain, count(*) AS c FROM s GROUP BY view_name, entity_name, join_key, source_table, timestamp_field, ttl_days, domain),
m AS (SELECT * FROM combos QUALIFY row_number() OVER (PARTITION BY view_name ORDER BY c DESC,
      entity_name NULLS FIRST, join_key NULLS FIRST, source_table NULLS FIRST, timestamp_field NULLS FIRST,
      ttl_days NULLS FIRST, domain NULLS FIRST) = 1),
i AS (SELECT c.view_name, CAST(sum(CASE WHEN (c.entity_name, c.join_key, c.source_table, c.timestamp_field, c.ttl_days, c.domain)
                                  IS DISTINCT FROM (m.entity_name, m.join_key, m.source_table, m.timestamp_field, m.ttl_days, m.domain)
                                  THEN c.c ELSE 0 END) AS BIGINT) AS inconsistent_view
      FROM combos c JOIN m USING (view_name) GROUP BY c.view_name),
w AS (SELECT * FROM v JOIN d USING (view_name) JOIN i USING (view_name))
SELECT view_name, check_name, CAST(violations AS BIGINT) AS violations, feature_count
FROM w UNPIVOT (violations FOR check_name IN (missing_name, unknown_type, duplicate_feature, missing_source, bad_ttl,
                                              inconsistent_view))
