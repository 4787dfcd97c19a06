"""Independent statements of what the queries return, as DuckDB SQL.

Each constant is one query over the input tables registered as views under
their names (search_impressions, search_impressions_late, ctr_counts,
ctr_store, ctr_store_log).  Attribution is written differently from the Spark plan: each
search is joined to the kept rows of its chain at or before its own position,
and the best copy per game wins (click first, then the nearest).  The running
totals are a recursive fold over the days.  Tests run these against the Spark
queries.
"""

# Example parameters, the same as the queries' defaults.
_FIRST, _LAST = "20250601", "20250614"


def _base(source: str = "search_impressions") -> str:
    """CTEs: normalized rows, kept rows, searches, positions, copies, attributed rows."""
    return f"""
normalized AS (
    SELECT udid, sessionid, query, TRY_CAST("timestamp" AS BIGINT) AS ts,
           CAST(coalesce(gameid, 0) AS INTEGER) AS gameid,
           CASE WHEN isclick IS NOT NULL AND isclick <> 0 THEN 1 ELSE 0 END AS click,
           CASE WHEN isremain IS NOT NULL AND isremain <> 0 THEN 1 ELSE 0 END AS remain,
           1 AS numshow, datekey
    FROM {source}
    WHERE regexp_full_match("timestamp", '[+-]?[0-9]+') AND TRY_CAST("timestamp" AS BIGINT) IS NOT NULL
),
deduped AS (
    SELECT datekey, udid, sessionid, query, ts, gameid,
           max(click * 2 + remain) // 2 AS click, max(click * 2 + remain) % 2 AS remain
    FROM normalized GROUP BY datekey, udid, sessionid, query, ts, gameid
),
searches AS (
    SELECT datekey, udid, sessionid, query, ts, max(click) AS any_click,
           count(DISTINCT gameid) AS results
    FROM normalized GROUP BY datekey, udid, sessionid, query, ts
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY datekey, udid, sessionid ORDER BY ts DESC, query ASC NULLS FIRST) AS pos
    FROM searches
),
marked AS (
    SELECT *, max(CASE WHEN any_click = 1 THEN pos END) OVER (
        PARTITION BY datekey, udid, sessionid ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_click
    FROM ranked
),
positions AS (
    SELECT datekey, udid, sessionid, query, ts, any_click, results, pos,
           coalesce(last_click, 1) AS chain, last_click IS NOT NULL AS head_clicked
    FROM marked
),
copies AS (
    SELECT d.datekey, d.udid, d.sessionid, d.gameid, d.click, d.remain, p.pos, p.chain,
           count(*) OVER (PARTITION BY d.datekey, d.udid, d.sessionid, p.chain, d.gameid) AS ncopies
    FROM deduped d JOIN positions p
      ON d.datekey = p.datekey AND d.udid IS NOT DISTINCT FROM p.udid
     AND d.sessionid IS NOT DISTINCT FROM p.sessionid AND d.query IS NOT DISTINCT FROM p.query AND d.ts = p.ts
),
received AS (
    SELECT s.udid, s.sessionid, s.query, s.ts, s.datekey, s.pos, s.chain, c.gameid, c.pos AS src_pos,
           CASE WHEN c.click = 1 AND c.ncopies > 1 THEN 2 ELSE 1 END AS numshow,
           c.click AS numclick, c.remain AS numremain
    FROM positions s JOIN copies c
      ON s.datekey = c.datekey AND s.udid IS NOT DISTINCT FROM c.udid
     AND s.sessionid IS NOT DISTINCT FROM c.sessionid AND c.chain = s.chain AND c.pos <= s.pos
    QUALIFY row_number() OVER (
        PARTITION BY s.datekey, s.udid, s.sessionid, s.pos, c.gameid ORDER BY c.click DESC, c.pos DESC) = 1
),
attributed AS (
    SELECT udid, sessionid, query AS searchterm, CAST(ts AS VARCHAR) AS querytimestamp, gameid,
           CAST(numshow AS INTEGER) AS numshow, CAST(numclick AS INTEGER) AS numclick,
           CAST(numremain AS INTEGER) AS numremain, datekey
    FROM received
),
daily AS (
    SELECT searchterm, gameid, CAST(sum(numshow) AS DOUBLE) AS numshow, CAST(sum(numclick) AS DOUBLE) AS numclick,
           CAST(sum(numremain) AS DOUBLE) AS numremain, datekey
    FROM attributed GROUP BY datekey, searchterm, gameid
)"""


def _with(body: str, source: str = "search_impressions", extra: str = "") -> str:
    return f"WITH {_base(source)}{extra}\n{body}"


def _fold(source: str, first: str, last: str) -> str:
    """CTEs after the base: the capped running totals of every day, as `folded`."""
    return f""",
days AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS VARCHAR) AS datekey, CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS i
    FROM range(strptime('{first}', '%Y%m%d'), strptime('{last}', '%Y%m%d') + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
),
seed AS (
    SELECT searchterm, gameid, sum(numshow) AS numshow, sum(numclick) AS numclick, sum(numremain) AS numremain
    FROM ctr_counts WHERE datekey = 'sum_' || strftime(strptime('{first}', '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d')
    GROUP BY searchterm, gameid
),
day_items AS (
    SELECT d.i, y.searchterm, y.gameid, y.numshow, y.numclick, y.numremain
    FROM daily y JOIN days d ON y.datekey = d.datekey
),
pairs AS (SELECT DISTINCT searchterm, gameid FROM (SELECT searchterm, gameid FROM seed UNION ALL
          SELECT searchterm, gameid FROM day_items))"""


FOLD_STEPS = """
folded(i, searchterm, gameid, numshow, numclick, numremain) AS (
    SELECT 0, p.searchterm, p.gameid, s.numshow, s.numclick, s.numremain
    FROM pairs p LEFT JOIN seed s ON p.searchterm IS NOT DISTINCT FROM s.searchterm AND p.gameid = s.gameid
    UNION ALL
    SELECT m.i, m.searchterm, m.gameid,
           CASE WHEN m.s IS NULL THEN NULL WHEN m.s > 10000.0 THEN 10000.0 ELSE m.s END,
           CASE WHEN m.s IS NULL THEN NULL WHEN m.s > 10000.0 THEN m.c / m.s * 10000.0 ELSE m.c END,
           CASE WHEN m.s IS NULL THEN NULL WHEN m.s > 10000.0 THEN m.r / m.s ELSE m.r END
    FROM (
        SELECT f.i + 1 AS i, f.searchterm, f.gameid,
               CASE WHEN f.numshow IS NULL AND x.numshow IS NULL THEN NULL
                    ELSE coalesce(f.numshow, 0) + coalesce(x.numshow, 0) END AS s,
               CASE WHEN f.numclick IS NULL AND x.numclick IS NULL THEN NULL
                    ELSE coalesce(f.numclick, 0) + coalesce(x.numclick, 0) END AS c,
               CASE WHEN f.numremain IS NULL AND x.numremain IS NULL THEN NULL
                    ELSE coalesce(f.numremain, 0) + coalesce(x.numremain, 0) END AS r
        FROM folded f
        LEFT JOIN day_items x ON x.i = f.i + 1 AND x.searchterm IS NOT DISTINCT FROM f.searchterm AND x.gameid = f.gameid
        WHERE f.i < (SELECT max(i) FROM days)
    ) m
)"""


def _folded(source: str, first: str, last: str) -> str:
    """A full WITH RECURSIVE prefix ending with the `folded` CTE."""
    return f"WITH RECURSIVE {_base(source)}{_fold(source, first, last)},{FOLD_STEPS}"


def _final_snapshot(source: str, first: str = _FIRST, last: str = _LAST) -> str:
    return _folded(source, first, last) + f"""
SELECT searchterm, gameid, numshow, numclick, numremain, 'sum_{last}' AS datekey
FROM folded WHERE i = (SELECT max(i) FROM days) AND numshow IS NOT NULL"""


# Java-style text of a 32-bit float: shortest digits, E-notation below 0.001.
_FLOAT_TEXT = """CASE WHEN abs(f) >= 0.001 THEN CAST(f AS VARCHAR)
     ELSE (CASE WHEN f < 0 THEN '-' ELSE '' END)
          || left(regexp_extract(ltrim(CAST(abs(f) AS VARCHAR), '0.'), '^[0-9]+'), 1) || '.'
          || coalesce(nullif(substr(regexp_extract(ltrim(CAST(abs(f) AS VARCHAR), '0.'), '^[0-9]+'), 2), ''), '0')
          || 'E-' || CAST(length(regexp_extract(CAST(abs(f) AS VARCHAR), '^0\\.(0*)', 1)) + 1 AS VARCHAR)
END"""


def _entries(snapshot: str) -> str:
    return f"""entries AS (
    SELECT key, field, {_FLOAT_TEXT} AS value FROM (
        SELECT searchterm AS key, CAST(gameid AS VARCHAR) AS field,
               CAST(numclick / nullif(numshow, 0) AS FLOAT) AS f
        FROM ctr_counts
        WHERE datekey = '{snapshot}' AND searchterm IS NOT NULL AND numshow IS NOT NULL AND numclick IS NOT NULL
    ) WHERE f IS NOT NULL AND f <> 0 AND NOT isnan(f) AND NOT isinf(f)
)"""


def _published(snapshot: str) -> str:
    return f"""WITH {_entries(snapshot)}
SELECT key, field, value FROM entries
UNION ALL
SELECT s.key, s.field, s.value FROM ctr_store s
WHERE NOT EXISTS (SELECT 1 FROM entries e WHERE e.key = s.key AND e.field = s.field)"""


NORMALIZE_IMPRESSIONS_SQL = _with("SELECT udid, sessionid, query, ts, gameid, click, remain, numshow, datekey FROM normalized")

QUARANTINED_ROWS_SQL = """
SELECT *, 'bad_timestamp' AS reason FROM search_impressions
WHERE NOT coalesce(regexp_full_match("timestamp", '[+-]?[0-9]+') AND TRY_CAST("timestamp" AS BIGINT) IS NOT NULL, false)"""

DEDUPED_ROWS_SQL = _with("""
SELECT d.datekey, d.udid, d.sessionid, d.query, d.ts, d.gameid, d.click, d.remain, s.any_click
FROM deduped d JOIN searches s ON d.datekey = s.datekey AND d.udid IS NOT DISTINCT FROM s.udid
 AND d.sessionid IS NOT DISTINCT FROM s.sessionid AND d.query IS NOT DISTINCT FROM s.query AND d.ts = s.ts""")

NESTED_SEARCHES_SQL = _with("""
SELECT datekey, udid, sessionid, query, ts,
       list({'gameid': gameid, 'numshow': 1, 'click': click, 'remain': remain} ORDER BY gameid) AS results,
       max(click) = 1 AS clicked
FROM deduped GROUP BY datekey, udid, sessionid, query, ts""")

NESTED_SESSIONS_SQL = _with("""
SELECT datekey, udid, sessionid,
       list({'pos': CAST(pos AS INTEGER), 'query': query, 'ts': ts, 'clicked': any_click = 1} ORDER BY pos) AS searches,
       CAST(count(*) AS INTEGER) AS n_searches
FROM positions GROUP BY datekey, udid, sessionid""")

CHAIN_LINKS_SQL = _with("""
SELECT datekey, udid, sessionid, query, ts, CAST(pos AS INTEGER) AS pos, CAST(chain AS INTEGER) AS chain,
       any_click = 1 AS clicked
FROM positions""")

ATTRIBUTED_ROWS_SQL = _with("SELECT * FROM attributed")

FLATTENED_SESSIONS_SQL = _with("""
SELECT udid, sessionid, query AS searchterm, CAST(ts AS VARCHAR) AS querytimestamp, gameid, 1 AS numshow,
       click AS numclick, remain AS numremain, datekey
FROM deduped""")

DAILY_COUNTS_SQL = _with("SELECT * FROM daily")

ATTRIBUTED_CTR_BY_PAIR_SQL = _with("""
SELECT searchterm, gameid, CAST(sum(numshow) AS BIGINT) AS shows, CAST(sum(numclick) AS BIGINT) AS clicks,
       CAST(sum(numremain) AS BIGINT) AS remains, CAST(sum(numclick) AS DOUBLE) / sum(numshow) AS ctr
FROM attributed GROUP BY searchterm, gameid""")

RAW_CTR_BY_PAIR_SQL = _with("""
SELECT query AS searchterm, gameid, count(*) AS shows, CAST(sum(click) AS BIGINT) AS clicks,
       CAST(sum(remain) AS BIGINT) AS remains, CAST(sum(click) AS DOUBLE) / count(*) AS ctr
FROM deduped GROUP BY query, gameid""")

ATTRIBUTION_LIFT_SQL = _with("""
SELECT coalesce(r.searchterm, a.searchterm) AS searchterm, coalesce(r.gameid, a.gameid) AS gameid,
       coalesce(r.shows, 0) AS raw_shows, coalesce(r.clicks, 0) AS raw_clicks,
       coalesce(a.shows, 0) AS attributed_shows, coalesce(a.clicks, 0) AS attributed_clicks
FROM raw_pairs r FULL OUTER JOIN attributed_pairs a
  ON r.searchterm IS NOT DISTINCT FROM a.searchterm AND r.gameid = a.gameid""", extra=""",
raw_pairs AS (SELECT query AS searchterm, gameid, count(*) AS shows, CAST(sum(click) AS BIGINT) AS clicks
              FROM deduped GROUP BY query, gameid),
attributed_pairs AS (SELECT searchterm, gameid, CAST(sum(numshow) AS BIGINT) AS shows,
                     CAST(sum(numclick) AS BIGINT) AS clicks FROM attributed GROUP BY searchterm, gameid)""")

DAILY_CTR_BY_PAIR_SQL = _with("""
SELECT datekey, searchterm, gameid, numshow, numclick, numclick / numshow AS ctr,
       min(datekey) OVER (PARTITION BY searchterm, gameid) AS first_day
FROM daily""")

GAME_ROLLUP_SQL = _with("""
SELECT gameid, CAST(sum(numshow) AS BIGINT) AS shows, CAST(sum(numclick) AS BIGINT) AS clicks,
       CAST(sum(numremain) AS BIGINT) AS remains, count(DISTINCT coalesce(searchterm, chr(0) || 'null')) AS terms,
       CAST(sum(numclick) AS DOUBLE) / sum(numshow) AS ctr
FROM attributed GROUP BY gameid""")

TERM_ROLLUP_SQL = _with("""
SELECT searchterm, CAST(sum(numshow) AS BIGINT) AS shows, CAST(sum(numclick) AS BIGINT) AS clicks,
       CAST(sum(numremain) AS BIGINT) AS remains, count(DISTINCT gameid) AS games,
       CAST(sum(numclick) AS DOUBLE) / sum(numshow) AS ctr
FROM attributed GROUP BY searchterm""")

INHERITED_CLICKS_SQL = _with("""
SELECT r.query AS searchterm, r.gameid,
       count(*) FILTER (WHERE d.click IS DISTINCT FROM 1) AS inherited_clicks,
       count(*) FILTER (WHERE d.click = 1) AS own_clicks
FROM received r LEFT JOIN deduped d
  ON r.datekey = d.datekey AND r.udid IS NOT DISTINCT FROM d.udid AND r.sessionid IS NOT DISTINCT FROM d.sessionid
 AND r.query IS NOT DISTINCT FROM d.query AND r.ts = d.ts AND r.gameid = d.gameid
WHERE r.numclick = 1
GROUP BY r.query, r.gameid
HAVING count(*) FILTER (WHERE d.click IS DISTINCT FROM 1) > 0""")

TERM_DAILY_STATS_SQL = _with("""
SELECT datekey, query, count(*) AS searches, count(*) FILTER (WHERE any_click = 1) AS clicked_searches,
       count(DISTINCT udid) AS devices, CAST(sum(results) AS BIGINT) AS results
FROM searches GROUP BY datekey, query""")

DEVICE_DAILY_ACTIVITY_SQL = _with("""
SELECT datekey, udid, count(DISTINCT coalesce(sessionid, chr(0) || 'null')) AS sessions, count(*) AS searches,
       count(*) FILTER (WHERE any_click = 1) AS clicked_searches
FROM searches GROUP BY datekey, udid""")

_LOCAL_MS = "(CASE WHEN ts >= 100000000000 OR ts <= -100000000000 THEN ts ELSE ts * 1000 END + 28800000)"

HOURLY_VOLUME_SQL = _with(f"""
SELECT strftime(DATE '1970-01-01' + CAST(floor({_LOCAL_MS} / 86400000) AS INTEGER), '%Y%m%d') AS day,
       CAST(floor((({_LOCAL_MS} % 86400000) + 86400000) % 86400000 / 3600000) AS INTEGER) AS hour,
       count(*) AS searches, CAST(sum(results) AS BIGINT) AS results, CAST(sum(clicks) AS BIGINT) AS clicks
FROM (SELECT s.*, c.clicks FROM searches s JOIN (
        SELECT datekey, udid, sessionid, query, ts, sum(click) AS clicks FROM deduped
        GROUP BY datekey, udid, sessionid, query, ts) c
      ON s.datekey = c.datekey AND s.udid IS NOT DISTINCT FROM c.udid AND s.sessionid IS NOT DISTINCT FROM c.sessionid
     AND s.query IS NOT DISTINCT FROM c.query AND s.ts = c.ts)
GROUP BY 1, 2""")

REFORMULATION_PAIRS_SQL = _with("""
SELECT o.query AS from_query, n.query AS to_query, count(*) AS n, count(DISTINCT o.udid) AS devices,
       count(*) FILTER (WHERE o.head_clicked) AS led_to_click
FROM positions o JOIN positions n
  ON o.datekey = n.datekey AND o.udid IS NOT DISTINCT FROM n.udid AND o.sessionid IS NOT DISTINCT FROM n.sessionid
 AND n.pos = o.pos - 1 AND n.chain = o.chain
WHERE o.pos > o.chain
GROUP BY o.query, n.query""")

CHAIN_HISTOGRAM_SQL = _with("""
SELECT c.datekey, c.length, count(*) AS chains, count(*) FILTER (WHERE c.head_clicked) AS clicked_chains,
       CAST(sum(c.rows) AS BIGINT) AS attributed_rows
FROM (
    SELECT p.datekey, p.udid, p.sessionid, p.chain, CAST(count(*) AS INTEGER) AS length,
           bool_or(p.head_clicked) AS head_clicked, sum(coalesce(r.n, 0)) AS rows
    FROM positions p LEFT JOIN (
        SELECT datekey, udid, sessionid, pos, count(*) AS n FROM received GROUP BY datekey, udid, sessionid, pos) r
      ON p.datekey = r.datekey AND p.udid IS NOT DISTINCT FROM r.udid
     AND p.sessionid IS NOT DISTINCT FROM r.sessionid AND p.pos = r.pos
    GROUP BY p.datekey, p.udid, p.sessionid, p.chain
) c GROUP BY c.datekey, c.length""")

FAILED_TERMS_SQL = _with("""
SELECT query, count(*) AS searches, count(*) FILTER (WHERE any_click = 1) AS clicked,
       count(*) FILTER (WHERE any_click = 0 AND head_clicked) AS rescued,
       count(*) FILTER (WHERE NOT head_clicked) AS failed,
       CAST(count(*) FILTER (WHERE NOT head_clicked) AS DOUBLE) / count(*) AS failed_share
FROM positions GROUP BY query""")

_SESSION_FIGURES = """,
session_figures AS (
    SELECT p.datekey, p.udid, p.sessionid, count(*) AS searches, count(*) FILTER (WHERE p.any_click = 1) AS clicked_searches,
           count(*) FILTER (WHERE p.pos = p.chain) AS chains, CAST(sum(p.results) AS BIGINT) AS results,
           min(p.ts) AS first_ts, max(p.ts) AS last_ts
    FROM positions p GROUP BY p.datekey, p.udid, p.sessionid
),
session_rows AS (SELECT datekey, udid, sessionid, count(*) AS attributed_rows FROM received
                 GROUP BY datekey, udid, sessionid),
chain_lengths AS (SELECT datekey, udid, sessionid, CAST(max(n) AS INTEGER) AS longest_chain FROM (
                    SELECT datekey, udid, sessionid, chain, count(*) AS n FROM positions
                    GROUP BY datekey, udid, sessionid, chain) GROUP BY datekey, udid, sessionid),
summary AS (
    SELECT f.*, r.attributed_rows, l.longest_chain
    FROM session_figures f
    JOIN session_rows r ON f.datekey = r.datekey AND f.udid IS NOT DISTINCT FROM r.udid
     AND f.sessionid IS NOT DISTINCT FROM r.sessionid
    JOIN chain_lengths l ON f.datekey = l.datekey AND f.udid IS NOT DISTINCT FROM l.udid
     AND f.sessionid IS NOT DISTINCT FROM l.sessionid
)"""

SESSION_SUMMARY_SQL = _with("""
SELECT datekey, udid, sessionid, searches, clicked_searches, chains, results, attributed_rows, first_ts, last_ts
FROM summary""", extra=_SESSION_FIGURES)

LONG_CHAIN_SESSIONS_SQL = _with("""
SELECT datekey, udid, sessionid, longest_chain, searches, results, attributed_rows
FROM summary WHERE longest_chain >= 20""", extra=_SESSION_FIGURES)

_RAW_LOCAL_DAY = """(CASE WHEN regexp_full_match("timestamp", '[+-]?[0-9]+') THEN
    floor((CASE WHEN length(ltrim("timestamp", '+-')) > 11 THEN TRY_CAST("timestamp" AS BIGINT)
                ELSE TRY_CAST("timestamp" AS BIGINT) * 1000 END + 28800000) / 86400000) END)"""

IMPRESSION_VALIDATION_SQL = f"""
WITH rows_ AS (
    SELECT *, coalesce(regexp_full_match("timestamp", '[+-]?[0-9]+') AND TRY_CAST("timestamp" AS BIGINT) IS NOT NULL,
                       false) AS valid,
           {_RAW_LOCAL_DAY} AS event_day
    FROM search_impressions
),
repeats AS (
    SELECT datekey, CAST(sum(n - 1) AS BIGINT) AS exact_repeats FROM (
        SELECT datekey, count(*) AS n FROM search_impressions
        GROUP BY udid, sessionid, query, "timestamp", gameid, isclick, isremain, datekey) GROUP BY datekey
)
SELECT r.datekey, count(*) AS rows, count(*) FILTER (WHERE NOT valid) AS bad_timestamp,
       count(*) FILTER (WHERE udid IS NULL) AS null_udid, count(*) FILTER (WHERE sessionid IS NULL) AS null_sessionid,
       count(*) FILTER (WHERE query IS NULL) AS null_query,
       count(*) FILTER (WHERE regexp_full_match(query, '[ \\t]*')) AS blank_query,
       count(*) FILTER (WHERE gameid IS NULL) AS null_gameid,
       count(*) FILTER (WHERE isclick IS NULL OR isclick NOT IN (0, 1)) AS odd_isclick,
       count(*) FILTER (WHERE isremain IS NULL OR isremain NOT IN (0, 1)) AS odd_isremain,
       any_value(p.exact_repeats) AS exact_repeats,
       count(*) FILTER (WHERE valid AND event_day < date_diff('day', DATE '1970-01-01', strptime(r.datekey, '%Y%m%d')))
           AS late_rows
FROM rows_ r JOIN repeats p ON r.datekey = p.datekey
GROUP BY r.datekey"""

LATE_ROWS_SQL = f"""
SELECT datekey, event_day, count(*) AS rows,
       CAST(date_diff('day', strptime(event_day, '%Y%m%d'), strptime(datekey, '%Y%m%d')) AS INTEGER) AS lag_days
FROM (
    SELECT datekey, strftime(DATE '1970-01-01' + CAST({_RAW_LOCAL_DAY} AS INTEGER), '%Y%m%d') AS event_day
    FROM search_impressions
    WHERE regexp_full_match("timestamp", '[+-]?[0-9]+') AND TRY_CAST("timestamp" AS BIGINT) IS NOT NULL
) GROUP BY datekey, event_day"""

REPEATED_IMPRESSIONS_SQL = _with("""
SELECT e.datekey, e.rows, e.exact_repeats, g.repeated_games, g.conflicting_games
FROM (SELECT datekey, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS exact_repeats FROM (
          SELECT datekey, count(*) AS n FROM normalized
          GROUP BY udid, sessionid, query, ts, gameid, click, remain, numshow, datekey) GROUP BY datekey) e
JOIN (SELECT datekey, count(*) FILTER (WHERE n > 1) AS repeated_games,
             count(*) FILTER (WHERE min_c <> max_c OR min_r <> max_r) AS conflicting_games
      FROM (SELECT datekey, count(*) AS n, min(click) AS min_c, max(click) AS max_c, min(remain) AS min_r,
                   max(remain) AS max_r
            FROM normalized GROUP BY datekey, udid, sessionid, query, ts, gameid) GROUP BY datekey) g
  ON e.datekey = g.datekey""")

LARGEST_SESSIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, datekey ASC NULLS FIRST, udid ASC NULLS FIRST,
                               sessionid ASC NULLS FIRST) AS INTEGER) AS rank, datekey, udid, sessionid, rows
FROM (SELECT datekey, udid, sessionid, count(*) AS rows FROM search_impressions GROUP BY datekey, udid, sessionid)
QUALIFY rank <= 20"""

CROSS_MIDNIGHT_SQL = """
SELECT udid, sessionid, count(DISTINCT datekey) AS days, min(datekey) AS first_day, max(datekey) AS last_day,
       count(*) AS rows
FROM search_impressions WHERE udid IS NOT NULL AND sessionid IS NOT NULL
GROUP BY udid, sessionid HAVING count(DISTINCT datekey) >= 2"""

SHARED_SESSION_IDS_SQL = """
SELECT sessionid, count(DISTINCT udid) AS devices, count(DISTINCT datekey) AS days, count(*) AS rows
FROM search_impressions WHERE sessionid IS NOT NULL
GROUP BY sessionid HAVING count(DISTINCT udid) >= 2"""

DATE_KEYS_SQL = """
SELECT datekey, strftime(strptime(datekey, '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d') AS prev_datekey,
       'sum_' || datekey AS snapshot_key,
       'sum_' || strftime(strptime(datekey, '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d') AS prev_snapshot_key
FROM (SELECT DISTINCT datekey FROM search_impressions)"""

HEAVY_HITTERS_SQL = _with("""
SELECT datekey, query, searches_est FROM (
    SELECT datekey, query, count(*) AS searches_est, sum(count(*)) OVER (PARTITION BY datekey) AS n
    FROM searches GROUP BY datekey, query)
WHERE searches_est > n * 0.01""")

MERGED_COUNTS_SQL = """
SELECT searchterm, gameid, sum(numshow) AS numshow, sum(numclick) AS numclick, sum(numremain) AS numremain,
       'sum_20250531' AS datekey
FROM ctr_counts WHERE datekey IN ('sum_20250530', '20250531') GROUP BY searchterm, gameid"""

CAPPED_COUNTS_SQL = f"""
SELECT searchterm, gameid,
       CASE WHEN numshow > 10000.0 THEN 10000.0 ELSE numshow END AS numshow,
       CASE WHEN numshow > 10000.0 THEN numclick / numshow * 10000.0 ELSE numclick END AS numclick,
       CASE WHEN numshow > 10000.0 THEN numremain / numshow ELSE numremain END AS numremain, datekey
FROM ({MERGED_COUNTS_SQL}) WHERE numshow IS NOT NULL"""

SNAPSHOT_RATES_SQL = """
SELECT searchterm, gameid, numshow, numclick, numclick / nullif(numshow, 0) AS ctr
FROM ctr_counts WHERE datekey = 'sum_20250531'"""

SERVING_ENTRIES_SQL = f"WITH {_entries('sum_20250531')}\nSELECT key, field, value FROM entries"

SIX_DECIMAL_RATES_SQL = """
SELECT searchterm, gameid, ltrim(printf('%.6f', numclick / numshow), '0') AS ctr_text
FROM ctr_counts WHERE datekey = 'sum_20250531' AND numshow IS NOT NULL AND numclick IS NOT NULL AND numshow <> 0"""

TOP_GAMES_SQL = """
SELECT searchterm, CAST(rank AS INTEGER) AS rank, gameid, ctr FROM (
    SELECT searchterm, gameid, numclick / numshow AS ctr,
           row_number() OVER (PARTITION BY searchterm ORDER BY numclick / numshow DESC, numshow DESC, gameid) AS rank
    FROM ctr_counts WHERE datekey = 'sum_20250531' AND searchterm IS NOT NULL AND numclick IS NOT NULL
      AND numshow > 0)
WHERE rank <= 10"""

SNAPSHOT_DIFF_SQL = """
WITH o AS (SELECT * FROM ctr_counts WHERE datekey = 'sum_20250530'),
     n AS (SELECT * FROM ctr_counts WHERE datekey = 'sum_20250531')
SELECT coalesce(o.searchterm, n.searchterm) AS searchterm, coalesce(o.gameid, n.gameid) AS gameid,
       o.numshow AS old_numshow, n.numshow AS new_numshow, o.numclick AS old_numclick, n.numclick AS new_numclick,
       CASE WHEN o.gameid IS NULL THEN 'added' WHEN n.gameid IS NULL THEN 'removed'
            WHEN o.numshow IS NOT DISTINCT FROM n.numshow AND o.numclick IS NOT DISTINCT FROM n.numclick
             AND o.numremain IS NOT DISTINCT FROM n.numremain THEN 'same' ELSE 'changed' END AS status
FROM o FULL OUTER JOIN n ON o.searchterm IS NOT DISTINCT FROM n.searchterm AND o.gameid = n.gameid"""

SNAPSHOT_CHECKS_SQL = """
SELECT datekey, count(*) AS rows, count(*) FILTER (WHERE numshow IS NULL) AS null_show,
       count(*) FILTER (WHERE numclick IS NULL) AS null_click, count(*) FILTER (WHERE numremain IS NULL) AS null_remain,
       count(*) FILTER (WHERE searchterm IS NULL) AS null_term, count(*) FILTER (WHERE numshow > 10000) AS over_cap,
       count(*) FILTER (WHERE numclick > numshow) AS clicks_above_shows,
       count(*) - count(DISTINCT (coalesce(searchterm, chr(0) || 'null'), gameid)) AS duplicate_pairs
FROM ctr_counts GROUP BY datekey"""

BETA_PRIOR_SQL = """
WITH r AS (SELECT searchterm, gameid, numshow, numclick, numclick / numshow AS rate FROM ctr_counts
           WHERE datekey = 'sum_20250531' AND searchterm IS NOT NULL AND numclick IS NOT NULL AND numshow > 0),
m AS (SELECT avg(rate) AS m, var_pop(rate) AS v FROM r),
p AS (SELECT m * (m * (1 - m) / v - 1) AS alpha, (1 - m) * (m * (1 - m) / v - 1) AS beta FROM m)
SELECT searchterm, gameid, numshow, numclick, alpha, beta, (numclick + alpha) / (numshow + alpha + beta) AS smoothed
FROM r, p"""

STORE_DRIFT_SQL = f"""WITH {_entries('sum_20250531')}
SELECT coalesce(s.key, e.key) AS key, coalesce(s.field, e.field) AS field, s.value AS store_value,
       e.value AS new_value,
       CASE WHEN s.key IS NULL THEN 'new' WHEN e.key IS NULL THEN 'stale' WHEN s.value = e.value THEN 'same'
            ELSE 'changed' END AS status
FROM ctr_store s FULL OUTER JOIN entries e ON s.key = e.key AND s.field = e.field"""

STORE_CHECKS_SQL = """
SELECT key, field, value, problem FROM (
    SELECT *, CASE
        WHEN NOT coalesce(regexp_full_match(value, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                          AND TRY_CAST(value AS DOUBLE) BETWEEN 0 AND 1, false) THEN 'bad_value'
        WHEN NOT coalesce(regexp_full_match(field, '[+-]?[0-9]+') AND TRY_CAST(field AS INTEGER) IS NOT NULL, false)
            THEN 'bad_field'
        WHEN key = '' OR regexp_matches(key, '^\\s|\\s$') THEN 'bad_key' END AS problem
    FROM ctr_store) WHERE problem IS NOT NULL"""

PARTITION_ROWS_SQL = """
SELECT udid, sessionid, query, "timestamp", gameid, isclick, isremain FROM search_impressions WHERE datekey = '20250603'"""

OVERWRITTEN_TABLE_SQL = """
SELECT searchterm, gameid, numshow, numclick, numremain, datekey FROM ctr_counts WHERE datekey <> 'sum_20250531'
UNION ALL
SELECT searchterm, gameid, numshow, numclick, numremain, 'sum_20250531' FROM ctr_counts WHERE datekey = 'sum_20250530'"""

ONE_DAY_COUNTS_SQL = _with("SELECT * FROM daily WHERE datekey = '20250607'")

FIRST_SNAPSHOT_SQL = _with("""
SELECT searchterm, gameid,
       CASE WHEN numshow > 10000.0 THEN 10000.0 ELSE numshow END AS numshow,
       CASE WHEN numshow > 10000.0 THEN numclick / numshow * 10000.0 ELSE numclick END AS numclick,
       CASE WHEN numshow > 10000.0 THEN numremain / numshow ELSE numremain END AS numremain,
       'sum_20250601' AS datekey
FROM (SELECT searchterm, gameid, sum(numshow) AS numshow, sum(numclick) AS numclick, sum(numremain) AS numremain
      FROM (SELECT searchterm, gameid, numshow, numclick, numremain FROM ctr_counts WHERE datekey = 'sum_20250531'
            UNION ALL SELECT searchterm, gameid, numshow, numclick, numremain FROM daily WHERE datekey = '20250601')
      GROUP BY searchterm, gameid)
WHERE numshow IS NOT NULL""")

FINAL_SNAPSHOT_SQL = _final_snapshot("search_impressions")

BACKFILLED_SNAPSHOT_SQL = _final_snapshot("(SELECT * FROM search_impressions UNION ALL SELECT * FROM search_impressions_late)")

CAPPED_AGAINST_PLAIN_SQL = _folded("search_impressions", _FIRST, _LAST) + """,
plain AS (
    SELECT searchterm, gameid, sum(numshow) AS numshow, sum(numclick) AS numclick FROM (
        SELECT searchterm, gameid, numshow, numclick FROM seed
        UNION ALL SELECT searchterm, gameid, numshow, numclick FROM day_items) GROUP BY searchterm, gameid
)
SELECT f.searchterm, f.gameid, f.numclick / nullif(f.numshow, 0) AS capped_ctr,
       p.numclick / nullif(p.numshow, 0) AS plain_ctr, p.numshow AS plain_shows
FROM folded f LEFT JOIN plain p ON f.searchterm IS NOT DISTINCT FROM p.searchterm AND f.gameid = p.gameid
WHERE f.i = (SELECT max(i) FROM days) AND f.numshow IS NOT NULL"""

PUBLISHED_STORE_SQL = _published("sum_20250531")

PUBLISHED_OLDER_STORE_SQL = _published("sum_20250530")

HOURLY_RAW_CTR_SQL = _with(f"""
SELECT strftime(DATE '1970-01-01' + CAST(floor({_LOCAL_MS} / 86400000) AS INTEGER), '%Y-%m-%d') || ' '
       || lpad(CAST(CAST(floor((({_LOCAL_MS} % 86400000) + 86400000) % 86400000 / 3600000) AS INTEGER) AS VARCHAR),
               2, '0') || ':00' AS hour_start,
       query AS searchterm, gameid, count(*) AS shows, CAST(sum(click) AS BIGINT) AS clicks
FROM deduped GROUP BY 1, 2, 3""")

LAST_PUBLISHED_STORE_SQL = _folded("search_impressions", _FIRST, _LAST) + f""",
states AS (
    SELECT searchterm AS key, CAST(gameid AS VARCHAR) AS field, i, CAST(numclick / nullif(numshow, 0) AS FLOAT) AS f
    FROM folded WHERE i >= 1 AND numshow IS NOT NULL AND searchterm IS NOT NULL AND numclick IS NOT NULL
),
entries AS (
    SELECT key, field, {_FLOAT_TEXT} AS value FROM states
    WHERE f IS NOT NULL AND f <> 0 AND NOT isnan(f) AND NOT isinf(f)
    QUALIFY row_number() OVER (PARTITION BY key, field ORDER BY i DESC) = 1
)
SELECT key, field, value FROM entries
UNION ALL
SELECT s.key, s.field, s.value FROM ctr_store s
WHERE NOT EXISTS (SELECT 1 FROM entries e WHERE e.key = s.key AND e.field = s.field)"""

SNAPSHOT_HISTORY_SQL = _folded("search_impressions", _FIRST, _LAST) + """
SELECT d.datekey AS day, f.searchterm, f.gameid, f.numshow, f.numclick, f.numclick / f.numshow AS ctr
FROM folded f JOIN days d ON f.i = d.i
WHERE f.numshow IS NOT NULL"""

COMPACTED_STORE_SQL = """
SELECT key, field, arg_max(value, seq) AS value
FROM (SELECT key, field, value, seq FROM ctr_store_log UNION ALL SELECT key, field, value, -1 FROM ctr_store)
GROUP BY key, field"""

ROLLED_BACK_STORE_SQL = COMPACTED_STORE_SQL.replace("ctr_store_log", "ctr_store_log WHERE snapshot < 'sum_20250610'")

SNAPSHOT_AUDIT_SQL = f"""WITH expected AS ({CAPPED_COUNTS_SQL}),
stored AS (SELECT * FROM ctr_counts WHERE datekey = 'sum_20250531')
SELECT 'sum_20250531' AS datekey, coalesce(s.searchterm, e.searchterm) AS searchterm, coalesce(s.gameid, e.gameid) AS gameid,
       s.numshow AS stored_numshow, e.numshow AS expected_numshow, s.numclick AS stored_numclick,
       e.numclick AS expected_numclick, s.numremain AS stored_numremain, e.numremain AS expected_numremain
FROM stored s FULL JOIN expected e ON s.searchterm IS NOT DISTINCT FROM e.searchterm AND s.gameid = e.gameid
WHERE s.gameid IS NULL OR e.gameid IS NULL
   OR (s.numshow IS NULL) <> (e.numshow IS NULL) OR abs(s.numshow - e.numshow) > 1e-9 * greatest(abs(s.numshow), abs(e.numshow))
   OR (s.numclick IS NULL) <> (e.numclick IS NULL) OR abs(s.numclick - e.numclick) > 1e-9 * greatest(abs(s.numclick), abs(e.numclick))
   OR (s.numremain IS NULL) <> (e.numremain IS NULL)
   OR abs(s.numremain - e.numremain) > 1e-9 * greatest(abs(s.numremain), abs(e.numremain))"""

# For every day, the store is put together anew from the upserts sent before that day's rates.
RATE_CALIBRATION_SQL = _with("""
SELECT d.datekey, count(*) AS results, count(r.rate) AS rated, coalesce(sum(r.rate), 0.0) AS expected_clicks,
       CAST(coalesce(sum(CASE WHEN r.rate IS NOT NULL THEN d.click END), 0) AS BIGINT) AS clicks
FROM deduped d LEFT JOIN rates r ON r.day = d.datekey AND r.key = d.query AND r.field = CAST(d.gameid AS VARCHAR)
GROUP BY d.datekey""", extra=""",
ends AS (
    SELECT day, coalesce((SELECT min(seq) FROM ctr_store_log WHERE snapshot >= 'sum_' || day), 9223372036854775807) AS stop
    FROM (SELECT DISTINCT datekey AS day FROM search_impressions)
),
served AS (
    SELECT day, key, field, arg_max(value, seq) AS value
    FROM (SELECT day, key, field, value, seq FROM ends JOIN ctr_store_log ON seq < stop
          UNION ALL SELECT day, key, field, value, -1 FROM ends, ctr_store)
    GROUP BY day, key, field
),
rates AS (
    SELECT day, key, field, CAST(value AS DOUBLE) AS rate FROM served
    WHERE regexp_full_match(value, '[0-9]+([.][0-9]+)?(E-?[0-9]+)?') AND TRY_CAST(value AS DOUBLE) BETWEEN 0 AND 1
)""")

SINGLE_DEVICE_SQL = _with("""
SELECT p.searchterm, p.gameid, p.shows, p.clicks, t.devices, t.udid AS top_udid, t.clicks AS top_clicks,
       p.clicks / p.shows AS ctr, (p.clicks - t.clicks) / nullif(p.shows - t.shows, 0) AS ctr_without
FROM (SELECT searchterm, gameid, CAST(sum(numshow) AS BIGINT) AS shows, CAST(sum(numclick) AS BIGINT) AS clicks
      FROM attributed GROUP BY searchterm, gameid) p
JOIN (SELECT *, count(*) OVER (PARTITION BY searchterm, gameid) AS devices
      FROM (SELECT searchterm, gameid, udid, CAST(sum(numshow) AS BIGINT) AS shows, CAST(sum(numclick) AS BIGINT) AS clicks
            FROM attributed WHERE udid IS NOT NULL GROUP BY searchterm, gameid, udid)
      WHERE clicks > 0
      QUALIFY row_number() OVER (PARTITION BY searchterm, gameid ORDER BY clicks DESC, shows DESC, udid) = 1) t
  ON p.searchterm IS NOT DISTINCT FROM t.searchterm AND p.gameid = t.gameid""")

ORACLES = {
    "normalize_impressions": NORMALIZE_IMPRESSIONS_SQL,
    "quarantine_bad_impressions": QUARANTINED_ROWS_SQL,
    "dedupe_impressions": DEDUPED_ROWS_SQL,
    "build_searches": NESTED_SEARCHES_SQL,
    "build_sessions": NESTED_SESSIONS_SQL,
    "link_searches": CHAIN_LINKS_SQL,
    "attribute_results": ATTRIBUTED_ROWS_SQL,
    "flatten_sessions": FLATTENED_SESSIONS_SQL,
    "daily_counts": DAILY_COUNTS_SQL,
    "attributed_ctr_by_pair": ATTRIBUTED_CTR_BY_PAIR_SQL,
    "raw_ctr_by_pair": RAW_CTR_BY_PAIR_SQL,
    "attribution_lift": ATTRIBUTION_LIFT_SQL,
    "ctr_by_day_and_pair": DAILY_CTR_BY_PAIR_SQL,
    "game_ctr_rollup": GAME_ROLLUP_SQL,
    "term_ctr_rollup": TERM_ROLLUP_SQL,
    "inherited_clicks_by_game": INHERITED_CLICKS_SQL,
    "term_daily_stats": TERM_DAILY_STATS_SQL,
    "device_daily_activity": DEVICE_DAILY_ACTIVITY_SQL,
    "hourly_search_volume": HOURLY_VOLUME_SQL,
    "reformulation_pairs": REFORMULATION_PAIRS_SQL,
    "chain_length_histogram": CHAIN_HISTOGRAM_SQL,
    "failed_search_terms": FAILED_TERMS_SQL,
    "session_summary": SESSION_SUMMARY_SQL,
    "long_chain_sessions": LONG_CHAIN_SESSIONS_SQL,
    "impression_validation_report": IMPRESSION_VALIDATION_SQL,
    "late_row_report": LATE_ROWS_SQL,
    "repeat_impressions_report": REPEATED_IMPRESSIONS_SQL,
    "largest_sessions": LARGEST_SESSIONS_SQL,
    "cross_midnight_sessions": CROSS_MIDNIGHT_SQL,
    "shared_session_ids": SHARED_SESSION_IDS_SQL,
    "date_keys": DATE_KEYS_SQL,
    "heavy_hitter_terms": HEAVY_HITTERS_SQL,
    "merge_counts": MERGED_COUNTS_SQL,
    "cap_exposure": CAPPED_COUNTS_SQL,
    "click_through_rate": SNAPSHOT_RATES_SQL,
    "serving_entries": SERVING_ENTRIES_SQL,
    "format_ctr": SIX_DECIMAL_RATES_SQL,
    "top_games_per_term": TOP_GAMES_SQL,
    "snapshot_diff": SNAPSHOT_DIFF_SQL,
    "snapshot_validation": SNAPSHOT_CHECKS_SQL,
    "ctr_prior_fit": BETA_PRIOR_SQL,
    "partition_scan": PARTITION_ROWS_SQL,
    "partition_overwrite": OVERWRITTEN_TABLE_SQL,
    "daily_ctr_job": ONE_DAY_COUNTS_SQL,
    "bounded_output_files": ONE_DAY_COUNTS_SQL,
    "cumulative_ctr_job": FIRST_SNAPSHOT_SQL,
    "cumulative_ctr_range": FINAL_SNAPSHOT_SQL,
    "resume_after_stop": FINAL_SNAPSHOT_SQL,
    "backfill_late_deliveries": BACKFILLED_SNAPSHOT_SQL,
    "uncapped_vs_capped_ctr": CAPPED_AGAINST_PLAIN_SQL,
    "export_serving_files": SERVING_ENTRIES_SQL,
}
