"""Click traffic reports."""

from pyspark.sql import DataFrame, SparkSession

from termtrail.functions.urls import SECTION_PATTERN
from termtrail.operators import clicks, similarity, traffic, trends
from termtrail.plans.definitions import (
    CLICK_VIEWS,
    host_sql,
    lower_sql,
    normal_form_sql,
)
from termtrail.sources.tables import read_clicks, read_table


def parse_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw log lines from the queue into query and URL, flagging malformed lines."""
    parsed_df = clicks.parse_clicks(
        read_table(spark, data_dir, "log_lines"), "line", "mark"
    )
    return parsed_df.select("line_id", "valid", "query", "url")


PARSE_CLICK_LINES_SQL = r"""
    SELECT line_id, coalesce(regexp_matches(line, '\t[^\t]'), false) AS valid,
           CASE WHEN valid THEN split_part(line, chr(9), 1) END AS query,
           CASE WHEN valid THEN split_part(line, chr(9), 2) END AS url
    FROM log_lines"""


def url_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the host from each distinct clicked URL."""
    urls_df = (
        read_table(spark, data_dir, "search_clicks").select("url").dropna().distinct()
    )
    return clicks.with_host(urls_df)


URL_HOST_SQL = f"""
    SELECT DISTINCT url, {host_sql("url")} AS host FROM search_clicks WHERE url IS NOT NULL"""


def host_query_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks by host and query."""
    return clicks.count_clicks(read_clicks(spark, data_dir))


HOST_QUERY_COUNTS_SQL = f"WITH {CLICK_VIEWS} FROM counts"


def best_query_min_clicks(
    spark: SparkSession, data_dir: str, min_clicks: int = 5
) -> DataFrame:
    """Return each host's most-clicked query if it has at least ``min_clicks`` clicks."""
    top_queries_df = clicks.best_query_per_host(host_query_counts(spark, data_dir))
    return clicks.filter_min_clicks(top_queries_df, min_clicks)


BEST_QUERY_MIN_CLICKS_SQL = f"WITH {CLICK_VIEWS} FROM winners WHERE clicks >= 5"


def best_query_mode_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each host's top query under the legacy and exact counting modes."""
    return clicks.compare_modes(host_query_counts(spark, data_dir))


BEST_QUERY_MODE_DIFF_SQL = f"""
    WITH {CLICK_VIEWS},
    scores AS (
        SELECT host, query,
               CASE WHEN query = max(query) OVER (PARTITION BY host) THEN 0
                    WHEN query = '' THEN clicks ELSE clicks - 1 END AS score
        FROM counts)
    SELECT host, w.query AS exact_query, w.clicks AS exact_clicks,
           CASE WHEN score = 0 THEN '' ELSE s.query END AS legacy_query, score AS legacy_clicks,
           exact_query = legacy_query AS same_query
    FROM winners w JOIN scores s USING (host)
    QUALIFY row_number() OVER (PARTITION BY host ORDER BY score DESC, s.query) = 1"""


def min_clicks_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the host count and traffic retained at each ``min_clicks`` threshold."""
    return clicks.sweep_min_clicks(host_query_counts(spark, data_dir))


MIN_CLICKS_SWEEP_SQL = f"""
    WITH {CLICK_VIEWS},
    hosts AS (SELECT max(clicks) AS best, sum(clicks) AS total FROM counts GROUP BY host)
    SELECT min_clicks, count(*) AS hosts, sum(total)::BIGINT AS host_clicks,
           sum(total) / (SELECT count(*) FROM clicks) AS click_share
    FROM (SELECT DISTINCT best AS min_clicks FROM hosts) JOIN hosts ON best >= min_clicks
    GROUP BY min_clicks"""


def top_queries_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's ten most-clicked queries and their share of its traffic."""
    return traffic.top_queries_per_host(host_query_counts(spark, data_dir))


TOP_QUERIES_PER_HOST_SQL = f"""
    WITH {CLICK_VIEWS}
    SELECT host, row_number() OVER (PARTITION BY host ORDER BY clicks DESC, query)::INT AS rank,
           query, clicks, clicks / sum(clicks) OVER (PARTITION BY host) AS share
    FROM counts QUALIFY rank <= 10"""


def best_query_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the margin between each host's top two queries and flag statistical significance."""
    return traffic.best_query_margin(host_query_counts(spark, data_dir))


BEST_QUERY_MARGIN_SQL = f"""
    WITH {CLICK_VIEWS}
    SELECT host, query, clicks, lead(query) OVER best_first AS runner_up,
           clicks - lead(clicks, 1, 0) OVER best_first AS margin,
           margin >= 1.96 * sqrt(2 * clicks - margin) AS is_clear
    FROM counts WINDOW best_first AS (PARTITION BY host ORDER BY clicks DESC, query)
    QUALIFY row_number() OVER best_first = 1"""


def competing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queries whose clicks are split across a host's pages, which may be worth merging."""
    return traffic.competing_pages(read_clicks(spark, data_dir))


COMPETING_PAGES_SQL = f"""
    WITH {CLICK_VIEWS}
    SELECT host, query, sum(n)::BIGINT AS clicks, count(*) AS pages,
           first(page ORDER BY n DESC, page) AS top_page, max(n) AS top_page_clicks
    FROM (SELECT host, query, split_part(url, '#', 1) AS page, count(*) AS n
          FROM clicks GROUP BY ALL)
    GROUP BY host, query HAVING sum(n) >= 10 AND 4 * max(n) < 3 * sum(n)"""


def best_host_per_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most-clicked host for each query and flag navigational queries."""
    return traffic.best_host_per_query(host_query_counts(spark, data_dir))


BEST_HOST_PER_QUERY_SQL = f"""
    WITH {CLICK_VIEWS}
    SELECT query, first(host ORDER BY clicks DESC, host) AS host, max(clicks) AS clicks,
           sum(clicks)::BIGINT AS total_clicks, count(*) AS hosts,
           sum(clicks) >= 10 AND 10 * max(clicks) >= 9 * sum(clicks) AS navigational
    FROM counts GROUP BY query"""


def best_query_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's top query and the page's rank by clicks within its host."""
    return traffic.best_query_per_page(read_clicks(spark, data_dir))


BEST_QUERY_PER_PAGE_SQL = f"""
    WITH {CLICK_VIEWS}
    SELECT page, host, first(query ORDER BY n DESC, query) AS query, max(n) AS clicks,
           sum(n)::BIGINT AS page_clicks,
           row_number() OVER (PARTITION BY host ORDER BY sum(n) DESC, page) AS page_rank
    FROM (SELECT split_part(url, '#', 1) AS page, host, query, count(*) AS n
          FROM clicks GROUP BY ALL)
    GROUP BY page, host"""


def best_query_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's top query after normalizing hosts and queries."""
    return traffic.best_query_per_site(host_query_counts(spark, data_dir))


BEST_QUERY_NORMALIZED_SQL = rf"""
    WITH {CLICK_VIEWS},
    united AS (
        SELECT host, {normal_form_sql("query")} AS form,
               {lower_sql("host")}.regexp_replace('(?s).*@', '').regexp_replace(':[0-9]*$', '')
                   .regexp_replace('\.$', '').regexp_replace('^www\.', '') AS site
        FROM clicks),
    kept AS (FROM united WHERE site <> '' AND form <> '')
    SELECT site, form AS query, count(*) AS clicks,
           (SELECT count(DISTINCT host) FROM kept other WHERE other.site = kept.site) AS spellings
    FROM kept GROUP BY site, form
    QUALIFY row_number() OVER (PARTITION BY site ORDER BY count(*) DESC, form) = 1"""


def host_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the volume, diversity and concentration of each host's search traffic."""
    return traffic.host_traffic_profile(read_clicks(spark, data_dir))


HOST_TRAFFIC_PROFILE_SQL = f"""
    WITH {CLICK_VIEWS},
    shares AS (SELECT *, clicks / sum(clicks) OVER (PARTITION BY host) AS p FROM counts)
    SELECT host, sum(clicks)::BIGINT AS clicks, count(*) AS queries,
           (SELECT count(DISTINCT url) FROM clicks c WHERE c.host = shares.host) AS urls,
           count(*) FILTER (shares.clicks = 1) AS single_click_queries,
           max(p) AS best_share, sum(p * log2(1 / p)) AS entropy
    FROM shares GROUP BY host"""


def site_section_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up click counts and top queries by site section, by host and overall."""
    return traffic.site_section_rollup(read_clicks(spark, data_dir))


SITE_SECTION_ROLLUP_SQL = f"""
    WITH {CLICK_VIEWS},
    levels AS (
        SELECT 'section' AS level, host, regexp_extract(url, '{SECTION_PATTERN}', 2) AS section,
               query
        FROM clicks
        UNION ALL SELECT 'host', host, NULL, query FROM clicks
        UNION ALL SELECT 'all', NULL, NULL, query FROM clicks)
    SELECT level, host, section, sum(n)::BIGINT AS clicks, count(*) AS queries,
           first(query ORDER BY n DESC, query) AS best_query, max(n) AS best_clicks
    FROM (SELECT *, count(*) AS n FROM levels GROUP BY ALL) GROUP BY ALL"""


def query_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment queries into head, torso and tail by thirds of cumulative clicks."""
    return traffic.query_head_tail(read_clicks(spark, data_dir))


QUERY_HEAD_TAIL_SQL = f"""
    WITH {CLICK_VIEWS},
    queries AS (SELECT query, count(*) AS clicks FROM clicks GROUP BY query)
    SELECT query, clicks, coalesce(sum(clicks) OVER above, 0)::BIGINT AS clicks_above,
           ['head', 'torso', 'tail'][1 + 3 * clicks_above // sum(clicks) OVER ()::BIGINT] AS band
    FROM queries
    WINDOW above AS (ORDER BY clicks DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def host_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each host's competitors: other hosts that rank first by clicks for its queries."""
    return traffic.host_rivals(clicks.count_links(read_clicks(spark, data_dir)))


HOST_RIVALS_SQL = f"""
    WITH {CLICK_VIEWS},
    leaders AS (
        FROM links QUALIFY row_number() OVER (PARTITION BY query ORDER BY clicks DESC, host) = 1)
    SELECT links.host, leaders.host AS rival, count(*) AS queries,
           sum(links.clicks)::BIGINT AS own_clicks, sum(leaders.clicks)::BIGINT AS rival_clicks
    FROM links JOIN leaders USING (query) WHERE links.host <> leaders.host GROUP BY ALL"""


def query_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five autocomplete suggestions for each query prefix."""
    return traffic.query_completions(read_clicks(spark, data_dir))


QUERY_COMPLETIONS_SQL = f"""
    WITH {CLICK_VIEWS},
    forms AS (
        SELECT query, count(*) AS clicks
        FROM (SELECT {normal_form_sql("query")} AS query FROM clicks) GROUP BY query)
    SELECT left(query, n) AS typed,
           row_number() OVER (PARTITION BY typed ORDER BY clicks DESC, query)::INT AS rank,
           query, clicks
    FROM forms JOIN generate_series(1, 10) lengths(n) ON n <= length(query) QUALIFY rank <= 5"""


def best_query_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges over which each host's daily top query was unchanged."""
    return trends.best_query_history(read_clicks(spark, data_dir))


BEST_QUERY_HISTORY_SQL = f"""
    WITH {CLICK_VIEWS},
    wins AS (
        FROM daily
        QUALIFY row_number() OVER (PARTITION BY host, day ORDER BY clicks DESC, query) = 1),
    starts AS (
        FROM wins ANTI JOIN (SELECT host, query, day + 1 AS day FROM wins) USING (host, query, day))
    SELECT wins.host, starts.day AS first_day, max(wins.day) AS last_day, wins.query,
           sum(wins.clicks)::BIGINT AS clicks
    FROM wins ASOF JOIN starts ON wins.host = starts.host AND wins.day >= starts.day GROUP BY ALL"""


def rolling_best_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's top query over a trailing seven-day window, for each day it has clicks."""
    return trends.rolling_best_query(read_clicks(spark, data_dir))


ROLLING_BEST_QUERY_SQL = f"""
    WITH {CLICK_VIEWS},
    weeks AS (
        SELECT d.host, d.day, query, sum(clicks)::BIGINT AS clicks
        FROM (SELECT DISTINCT host, day FROM daily) d
        JOIN daily ON daily.host = d.host AND daily.day BETWEEN d.day - 6 AND d.day GROUP BY ALL)
    SELECT *, sum(clicks) OVER (PARTITION BY host, day)::BIGINT AS host_clicks FROM weeks
    QUALIFY row_number() OVER (PARTITION BY host, day ORDER BY clicks DESC, query) = 1"""


def trending_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily click spikes per query and return the most-clicked host for each spike."""
    return trends.trending_queries(read_clicks(spark, data_dir))


TRENDING_QUERIES_SQL = f"""
    WITH {CLICK_VIEWS},
    days AS (
        SELECT query, day, sum(clicks)::BIGINT AS clicks,
               (SELECT coalesce(sum(clicks), 0)::BIGINT FROM daily p
                WHERE p.query = d.query AND p.day BETWEEN d.day - 7 AND d.day - 1) AS prior_clicks,
               first(host ORDER BY d.clicks DESC, host) AS host
        FROM daily d GROUP BY query, day)
    FROM days
    WHERE clicks >= 5 AND clicks > prior_clicks AND day >= (SELECT min(day) + 7 FROM daily)"""


def click_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks per day that a streaming job would treat as late at each ``max_delay``."""
    return trends.count_late_arrivals(read_clicks(spark, data_dir))


CLICK_ARRIVAL_DELAYS_SQL = f"""
    SELECT day, max_delay_minutes, count(*) FILTER (delay > 60 * max_delay_minutes) AS late_clicks,
           late_clicks / count(*) AS late_share
    FROM (SELECT timezone('UTC', clicked_at)::DATE AS day,
                 epoch(received_at) - epoch(clicked_at) AS delay,
                 unnest({list(trends.DELAY_STEPS)}) AS max_delay_minutes
          FROM search_clicks WHERE query NOTNULL AND url NOTNULL AND clicked_at NOTNULL)
    GROUP BY day, max_delay_minutes"""


def similar_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mirrors and direct competitors by the Jaccard similarity of hosts' query sets."""
    return similarity.find_similar_hosts(
        clicks.count_links(read_clicks(spark, data_dir))
    )


SIMILAR_HOSTS_SQL = f"""
    WITH {CLICK_VIEWS},
    sized AS (SELECT *, count(*) OVER (PARTITION BY host) AS size FROM links)
    SELECT a.host AS host_a, b.host AS host_b, count(*) AS shared,
           shared / (a.size + b.size - shared) AS jaccard
    FROM sized a JOIN sized b ON a.query = b.query AND a.host < b.host
    GROUP BY a.host, b.host, a.size, b.size
    HAVING shared >= 3 AND 5 * shared >= a.size + b.size - shared"""


def related_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top five related queries by cosine similarity of URL click counts."""
    return similarity.find_related_queries(read_clicks(spark, data_dir))


RELATED_QUERIES_SQL = f"""
    WITH {CLICK_VIEWS},
    vectors AS (
        SELECT query, url, count(*) AS n,
               sqrt(sum(count(*) * count(*)) OVER (PARTITION BY query)) AS norm
        FROM clicks WHERE query <> '' AND url <> '' GROUP BY query, url),
    pairs AS (
        SELECT a.query, b.query AS related, count(*) AS shared_urls,
               sum(a.n * b.n) / min(a.norm * b.norm) AS cosine
        FROM vectors a JOIN vectors b ON a.url = b.url AND a.query <> b.query
        GROUP BY a.query, b.query HAVING shared_urls >= 2)
    SELECT query, row_number() OVER best_first::INT AS rank, related, shared_urls, cosine
    FROM pairs WINDOW best_first AS (PARTITION BY query ORDER BY round(cosine, 9) DESC, related)
    QUALIFY rank <= 5"""
