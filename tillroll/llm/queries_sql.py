"""Reference DuckDB SQL for two of the queries. The others are tested against brute force or held-out data."""

EXACT_DUPLICATES_SQL = r"""
    SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
        doc_id = min(doc_id) OVER equal AS kept, sha256(normalised) AS text_sha256
    FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised FROM documents)
    WINDOW equal AS (PARTITION BY normalised)"""

# Verdicts from direct rule matches only. For pages without links, these are the final verdicts.
URL_RULE_VERDICTS_SQL = """
    WITH rules(verdict, rule_host, rule_path) AS (VALUES
        ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
    parsed AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path, translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
        FROM pages)
    SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
    FROM parsed LEFT JOIN rules ON (host = rule_host OR suffix(host, '.' || rule_host)) AND prefix(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1"""
