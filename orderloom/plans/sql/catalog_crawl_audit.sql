-- uses: catalog_entries
WITH fetched AS (
    SELECT strftime(fetched_at, '%Y-%m') AS crawl_month, count(*) AS pages,
           count(*) FILTER (coalesce(http_status, 400) >= 400) AS failed_pages,
           count(*) FILTER (http_status < 400 AND (json_valid(body) AND regexp_matches(body, '^\s*\{')) IS NOT TRUE)
               AS broken_pages
    FROM catalog_pages
    GROUP BY ALL
), found AS (
    SELECT strftime(fetched_at, '%Y-%m') AS crawl_month, count(*) AS entries, list_distinct(list(id)) AS listed
    FROM catalog_entries
    GROUP BY ALL
), crawls AS (
    SELECT *, coalesce(listed, []) AS ids, coalesce(lag(listed) OVER (ORDER BY crawl_month), []) AS previous,
           coalesce((SELECT flatten(list(e.listed)) FROM found e WHERE e.crawl_month < fetched.crawl_month), []) AS earlier
    FROM fetched LEFT JOIN found USING (crawl_month)
)
SELECT crawl_month, pages, failed_pages, broken_pages, coalesce(entries, 0) AS entries, len(ids) AS products,
       len(ids) - len(list_intersect(ids, earlier)) AS new_products,
       len(list_intersect(ids, earlier)) - len(list_intersect(ids, previous)) AS relisted_products,
       len(previous) - len(list_intersect(ids, previous)) AS dropped_products
FROM crawls
