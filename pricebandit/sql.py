"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each statement reads the tables as views named after them and returns the same
rows as the corresponding job.  The tests compare the two.
"""

USABLE = """
  SELECT *, yield * fill_rate AS reward,
         -CAST(round_even(yield * fill_rate * 10000, 0) AS BIGINT) AS cost_e4
  FROM feedback_log
  WHERE date IS NOT NULL AND hour IS NOT NULL AND adunit IS NOT NULL AND upr IS NOT NULL
    AND yield IS NOT NULL AND fill_rate IS NOT NULL
    AND NOT isnan(upr) AND NOT isnan(yield) AND NOT isnan(fill_rate)
"""

CONTEXT_ROWS = f"""
  SELECT u.*, CAST(isodow(u.date) - 1 AS INT) AS day_num,
         CASE WHEN isodow(u.date) - 1 > 5 THEN 'yes' ELSE 'no' END AS is_weekend,
         CASE WHEN u.date IN (SELECT date FROM public_holidays) THEN 'yes' ELSE 'no' END AS is_holiday
  FROM ({USABLE}) u
"""

REWARD_COST = f"""
SELECT log_id, adunit, date, hour, upr, reward, cost_e4 / 10000.0 AS cost, cost_e4
FROM ({USABLE})
"""

CONTEXT_COUNTS = f"""
WITH r AS ({CONTEXT_ROWS}),
cells AS (
  SELECT adunit, hour, day_num AS day, is_holiday, is_weekend, upr, count(*) AS n_price
  FROM r GROUP BY ALL
)
SELECT *, sum(n_price) OVER (PARTITION BY adunit, hour, day, is_holiday, is_weekend) AS n_context FROM cells
"""

ACTION_VOCABULARY = f"""
SELECT upr, CAST(row_number() OVER (ORDER BY upr) - 1 AS INT) AS action_id, rows
FROM (SELECT upr, count(*) AS rows FROM ({USABLE}) GROUP BY upr)
"""

ACTION_COUNT = f"""
SELECT (SELECT count(DISTINCT upr) FROM ({USABLE})) AS k,
       (SELECT count(*) FROM ({USABLE})) AS usable_rows,
       (SELECT count(*) FROM feedback_log) AS all_rows
"""

WEEKDAY_MISMATCH_ROWS = """
SELECT date, day, CAST(isodow(date) - 1 AS INT) AS true_day,
       CAST(((day - (isodow(date) - 1)) % 7 + 7) % 7 AS INT) AS shift, count(*) AS rows
FROM feedback_log
WHERE date IS NOT NULL AND day IS NOT NULL AND day <> isodow(date) - 1
GROUP BY ALL
"""

UNION_CALENDARS = """
SELECT date, holiday, CAST(year(date) AS INT) AS year, count(*) AS copies
FROM public_holidays GROUP BY date, holiday
"""

DISTINCT_CONTEXTS = """
SELECT date, adunit, day, hour, count(*) AS lines FROM scoring_contexts GROUP BY ALL
"""

BEST_PRICE_PER_CONTEXT = f"""
WITH r AS ({CONTEXT_ROWS}),
arm AS (
  SELECT adunit, day_num AS day, hour, is_holiday, is_weekend, upr, count(*) AS n,
         CAST(sum(cost_e4) AS DOUBLE) / count(*) AS m
  FROM r GROUP BY ALL
)
SELECT adunit, day, hour, is_holiday, is_weekend, upr,
       CAST(n AS DOUBLE) / sum(n) OVER ctx AS action_probability,
       m / 10000 AS est_cost, n
FROM arm
WINDOW ctx AS (PARTITION BY adunit, day, hour, is_holiday, is_weekend)
QUALIFY row_number() OVER (ctx ORDER BY m, upr) = 1
"""

LOGGED_PRICE_LIST = f"""
SELECT adunit, list_sort(list(DISTINCT upr)) AS prices, CAST(count(DISTINCT upr) AS INT) AS n_prices,
       count(*) AS rows, min(upr) AS min_price, max(upr) AS max_price
FROM ({USABLE}) GROUP BY adunit
"""

PLACEMENT = """
  CASE WHEN n = 5 THEN parts[-2]
       WHEN n BETWEEN 2 AND 4 THEN
         CASE WHEN substr(parts[-2], 1, 2) IN ('AT', 'BT', 'AA') THEN parts[-2] ELSE 'not_available' END
  END AS page_type,
  CASE WHEN n = 5 THEN parts[-1]
       WHEN n BETWEEN 2 AND 4 THEN
         CASE WHEN lower(parts[-1]) IN ('left', 'feed', 'right', 'bottom', 'gallery', 'top', 'partnership',
                                        'right1', 'header', 'belly', 'map', 'mid', 'bot', 'img')
              THEN parts[-1] ELSE 'not_available' END
  END AS ad_position
"""

PARSE_ADUNIT = f"""
SELECT adunit, CAST(n AS INT) AS pieces, {PLACEMENT}
FROM (SELECT adunit, string_split(adunit, '/') AS parts, len(string_split(adunit, '/')) - 1 AS n
      FROM (SELECT DISTINCT adunit FROM feedback_log WHERE adunit IS NOT NULL))
"""

TRAINING_ROWS = f"""
  SELECT * FROM (
    SELECT r.*, {PLACEMENT}
    FROM (SELECT *, string_split(adunit, '/') AS parts, len(string_split(adunit, '/')) - 1 AS n
          FROM ({CONTEXT_ROWS})) r)
  WHERE page_type IS NOT NULL AND ad_position IS NOT NULL
"""

PROPENSITY_ROWS = """
  SELECT *, CAST(count(*) OVER (PARTITION BY adunit, hour, day_num, is_holiday, is_weekend, upr) AS DOUBLE)
            / count(*) OVER (PARTITION BY adunit, hour, day_num, is_holiday, is_weekend) AS p
  FROM ({0})
"""

CALENDAR_FLAGS = """
SELECT l.*, CAST(isodow(date) - 1 AS INT) AS day_num,
       CASE WHEN date IS NULL THEN NULL WHEN isodow(date) - 1 > 5 THEN 'yes' ELSE 'no' END AS is_weekend,
       CASE WHEN date IN (SELECT date FROM public_holidays) THEN 'yes' ELSE 'no' END AS is_holiday
FROM feedback_log l
"""

ACTION_PROBABILITY = f"""
SELECT log_id, adunit, hour, day_num AS day, is_holiday, is_weekend, upr, cost_e4 / 10000.0 AS cost, p AS action_probability
FROM ({PROPENSITY_ROWS.format(CONTEXT_ROWS)})
"""

IPS_COST_CELLS = f"""
SELECT day_num AS day, hour, is_holiday, is_weekend, page_type, ad_position, upr, count(*) AS n,
       sum(1 / p) AS weight, sum((cost_e4 / 10000.0) / p) / sum(1 / p) AS est_cost
FROM ({PROPENSITY_ROWS.format(TRAINING_ROWS)}) r
GROUP BY ALL
"""

TABLE_POLICY_CHOICES = f"""
WITH cells AS ({IPS_COST_CELLS}),
best AS (
  SELECT day, hour, is_holiday, is_weekend, page_type, ad_position, upr, est_cost, weight FROM cells
  QUALIFY row_number() OVER (PARTITION BY day, hour, is_holiday, is_weekend, page_type, ad_position
                             ORDER BY est_cost, upr) = 1
),
per_price AS (
  SELECT upr, sum(est_cost * weight) / sum(weight) AS est_cost, sum(weight) AS weight FROM cells GROUP BY upr
),
fallback AS (
  SELECT CAST(NULL AS INT) AS day, CAST(NULL AS INT) AS hour, CAST(NULL AS VARCHAR) AS is_holiday,
         CAST(NULL AS VARCHAR) AS is_weekend, CAST(NULL AS VARCHAR) AS page_type, CAST(NULL AS VARCHAR) AS ad_position,
         upr, est_cost, weight
  FROM per_price QUALIFY row_number() OVER (ORDER BY est_cost, upr) = 1
)
SELECT * FROM best UNION ALL SELECT * FROM fallback
"""

BEST_PRICE_PER_SLOT = f"""
WITH r AS (SELECT * EXCLUDE (day), CAST(isodow(date) - 1 AS INT) AS day FROM ({USABLE})),
cells AS (
  SELECT adunit, day, hour, upr, count(*) AS n, CAST(sum(cost_e4) AS DOUBLE) / count(*) AS m,
         sum(reward) / count(*) AS mean_reward
  FROM r GROUP BY ALL
)
SELECT adunit, day, hour, upr, mean_reward, n,
       count(*) OVER (PARTITION BY adunit, day, hour) AS prices_tried
FROM cells
QUALIFY row_number() OVER (PARTITION BY adunit, day, hour ORDER BY m, upr) = 1
"""

PRICE_RESPONSE_CURVE = f"""
SELECT adunit, upr, count(*) AS rows, avg(fill_rate) AS mean_fill, avg(yield) AS mean_yield,
       avg(reward) AS mean_reward,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY adunit) AS share
FROM ({USABLE}) GROUP BY adunit, upr
"""

PLACEMENT_SUMMARY = f"""
WITH usable AS ({USABLE}),
parsed AS (
  SELECT l.adunit, l.log_id IN (SELECT log_id FROM usable) AS ok, l.yield * l.fill_rate AS reward, {PLACEMENT}
  FROM (SELECT *, string_split(adunit, '/') AS parts, len(string_split(adunit, '/')) - 1 AS n
        FROM feedback_log WHERE adunit IS NOT NULL) l
)
SELECT page_type, ad_position, count(*) AS rows, count(*) FILTER (WHERE ok) AS usable_rows,
       count(DISTINCT adunit) AS adunits, coalesce(sum(reward) FILTER (WHERE ok), 0.0) AS total_reward
FROM parsed GROUP BY ALL
"""

FEEDBACK_NULL_COUNTS = """
WITH t AS (SELECT count(*) AS rows,
  count(*) FILTER (WHERE log_id IS NULL) AS log_id,
  count(*) FILTER (WHERE date IS NULL) AS date,
  count(*) FILTER (WHERE day IS NULL) AS day,
  count(*) FILTER (WHERE hour IS NULL) AS hour,
  count(*) FILTER (WHERE adunit IS NULL) AS adunit,
  count(*) FILTER (WHERE upr IS NULL OR isnan(upr)) AS upr,
  count(*) FILTER (WHERE yield IS NULL OR isnan(yield)) AS yield,
  count(*) FILTER (WHERE fill_rate IS NULL OR isnan(fill_rate)) AS fill_rate,
  count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at
FROM feedback_log)
SELECT column_name, nulls, rows, CAST(nulls AS DOUBLE) / rows AS share FROM (
  SELECT 'log_id' AS column_name, log_id AS nulls, rows FROM t UNION ALL
  SELECT 'date', date, rows FROM t UNION ALL SELECT 'day', day, rows FROM t UNION ALL
  SELECT 'hour', hour, rows FROM t UNION ALL SELECT 'adunit', adunit, rows FROM t UNION ALL
  SELECT 'upr', upr, rows FROM t UNION ALL SELECT 'yield', yield, rows FROM t UNION ALL
  SELECT 'fill_rate', fill_rate, rows FROM t UNION ALL SELECT 'loaded_at', loaded_at, rows FROM t)
"""

LATE_ROWS_REPORT = """
WITH r AS (
  SELECT CAST(loaded_at AS DATE) AS load_day, date,
         CAST(floor(date_diff('microsecond', CAST(date AS TIMESTAMP) + to_hours(hour + 1), loaded_at) / 3600000000.0) AS BIGINT) AS delay
  FROM feedback_log WHERE date IS NOT NULL AND hour IS NOT NULL
)
SELECT load_day, count(*) AS rows, count(*) FILTER (WHERE delay >= 48) AS late_rows,
       max(delay) AS max_delay_hours, min(date) AS oldest_event_date
FROM r GROUP BY load_day
"""

DATE_RANGE = """
SELECT (SELECT min(date) FROM feedback_log) AS log_start, (SELECT max(date) FROM feedback_log) AS log_end,
       (SELECT count(*) FROM feedback_log) AS log_rows,
       (SELECT min(date) FROM scoring_contexts) AS context_start, (SELECT max(date) FROM scoring_contexts) AS context_end,
       (SELECT count(*) FROM scoring_contexts) AS context_rows
"""

DISTINCT_LOG_ROWS = "SELECT DISTINCT * FROM feedback_log"

ENCODE_ACTIONS = f"""
WITH v AS ({ACTION_VOCABULARY})
SELECT u.log_id, u.upr, v.action_id FROM ({USABLE}) u JOIN v ON u.upr = v.upr
"""

DECODE_ACTIONS = f"SELECT action_id, upr FROM ({ACTION_VOCABULARY})"

HOT_ADUNIT_SHARE = """
SELECT adunit, count(*) AS rows, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share,
       row_number() OVER (ORDER BY count(*) DESC, adunit ASC NULLS LAST) AS rank
FROM feedback_log GROUP BY adunit
"""

PRICE_COVERAGE_PER_CONTEXT = f"""
WITH c AS ({CONTEXT_COUNTS})
SELECT adunit, hour, day, is_holiday, is_weekend, max(n_context) AS rows, count(*) AS prices_tried,
       CAST(max(n_price) AS DOUBLE) / max(n_context) AS top_share, count(*) = 1 AS single_price
FROM c GROUP BY ALL
"""

FEATURE_VOCABULARY = f"""
WITH t AS ({TRAINING_ROWS}),
v AS (
  SELECT DISTINCT 'page_type' AS feature, page_type AS value FROM t UNION
  SELECT DISTINCT 'ad_position', ad_position FROM t UNION
  SELECT DISTINCT 'is_holiday', is_holiday FROM t UNION
  SELECT DISTINCT 'is_weekend', is_weekend FROM t
)
SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value COLLATE "C") - 1 AS INT) AS code FROM v
"""

VECTORIZE_FEATURES = f"""
SELECT day_num AS day, hour, is_holiday, is_weekend, page_type, ad_position,
       ['day=' || day_num, 'hour=' || hour, 'is_holiday=' || is_holiday, 'is_weekend=' || is_weekend,
        'page_type=' || page_type, 'ad_position=' || ad_position] AS tokens,
       count(*) AS rows
FROM ({TRAINING_ROWS}) GROUP BY ALL
"""

STREAM_LATE_ROW_QUARANTINE = f"""
SELECT log_id, adunit, date, hour, loaded_at,
       CAST(floor(date_diff('microsecond', CAST(date AS TIMESTAMP) + to_hours(hour + 1), loaded_at) / 3600000000.0) AS BIGINT) AS lateness_hours
FROM ({USABLE})
WHERE hour BETWEEN 0 AND 23 AND loaded_at > CAST(date AS TIMESTAMP) + to_hours(hour + 49)
"""

STREAM_HOURLY_REWARD = f"""
SELECT adunit, CAST(date AS TIMESTAMP) + to_hours(hour) AS event_start, count(*) AS rows, sum(reward) AS total_reward
FROM ({USABLE})
WHERE hour BETWEEN 0 AND 23 AND loaded_at <= CAST(date AS TIMESTAMP) + to_hours(hour + 49)
GROUP BY ALL
"""

STREAM_CONTEXT_PRICE_STATS = f"""
WITH r AS ({CONTEXT_ROWS}),
c AS (
  SELECT adunit, hour, day_num AS day, is_holiday, is_weekend, upr, count(*) AS n, sum(cost_e4) AS s
  FROM r GROUP BY adunit, hour, day_num, is_holiday, is_weekend, upr
)
SELECT adunit, hour, day, is_holiday, is_weekend, upr, n,
       CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY adunit, hour, day, is_holiday, is_weekend) AS action_probability,
       CAST(s AS DOUBLE) / n / 10000 AS mean_cost
FROM c
"""

RESUME_COST_CELLS = f"""
WITH r AS ({CONTEXT_ROWS})
SELECT adunit, hour, day_num AS day, is_holiday, is_weekend, upr, count(*) AS n, sum(cost_e4) AS sum_cost_e4,
       max(loaded_at) AS last_loaded_at
FROM r GROUP BY ALL
"""

MERGE_NEW_FEEDBACK = """
SELECT DISTINCT *,
  CASE WHEN log_id IN (SELECT log_id FROM feedback_log WHERE loaded_at < TIMESTAMP '2024-06-01')
        AND log_id IN (SELECT log_id FROM feedback_log WHERE loaded_at >= TIMESTAMP '2024-06-01') THEN 'updated'
       WHEN log_id IN (SELECT log_id FROM feedback_log WHERE loaded_at >= TIMESTAMP '2024-06-01') THEN 'inserted'
       ELSE 'history' END AS merge_action
FROM feedback_log
"""

HOLIDAY_FLAGS = """
WITH d AS (SELECT date, count(*) AS rows FROM feedback_log WHERE date IS NOT NULL GROUP BY date),
h AS (SELECT date, list_sort(list(DISTINCT upper(trim(holiday, E' \t\n\r\x0B\x0C')))) AS names FROM public_holidays GROUP BY date)
SELECT d.date, CASE WHEN h.names IS NULL THEN 'no' ELSE 'yes' END AS is_holiday,
       coalesce(h.names, []) AS holiday_names, d.rows
FROM d LEFT JOIN h ON d.date = h.date
"""


# ---------------------------------------------------------------------------
# Fragments over any source of log rows


def usable_from(src: str) -> str:
    return f"""
  SELECT *, yield * fill_rate AS reward,
         -CAST(round_even(yield * fill_rate * 10000, 0) AS BIGINT) AS cost_e4
  FROM {src}
  WHERE date IS NOT NULL AND hour IS NOT NULL AND adunit IS NOT NULL AND upr IS NOT NULL
    AND yield IS NOT NULL AND fill_rate IS NOT NULL
    AND NOT isnan(upr) AND NOT isnan(yield) AND NOT isnan(fill_rate)
"""


def featured(src: str) -> str:
    """Rows of ``src`` (with date and adunit) plus day_num, flags and placement."""
    return f"""
  SELECT * FROM (
    SELECT r.*, {PLACEMENT}
    FROM (SELECT x.*, CAST(isodow(x.date) - 1 AS INT) AS day_num,
                 CASE WHEN x.date IS NULL THEN NULL WHEN isodow(x.date) - 1 > 5 THEN 'yes' ELSE 'no' END AS is_weekend,
                 CASE WHEN x.date IN (SELECT date FROM public_holidays) THEN 'yes' ELSE 'no' END AS is_holiday,
                 string_split(x.adunit, '/') AS parts, len(string_split(x.adunit, '/')) - 1 AS n
          FROM ({src}) x) r)
"""


def training_from(src: str) -> str:
    """Usable, parsed rows of ``src`` with their propensity ``p``."""
    rows = f"SELECT * FROM ({featured(usable_from(src))}) WHERE page_type IS NOT NULL AND ad_position IS NOT NULL"
    return PROPENSITY_ROWS.format(rows)


def ips_from(src: str, keys: str = "day_num, hour, is_holiday, is_weekend, page_type, ad_position") -> str:
    return f"""
  SELECT {keys}, upr, count(*) AS n, sum(1 / p) AS weight,
         sum((cost_e4 / 10000.0) / p) / sum(1 / p) AS est_cost, sum(cost_e4) AS sum_cost_e4
  FROM ({training_from(src)}) GROUP BY {keys}, upr
"""


def policy_from(src: str) -> str:
    """Table policy (seen combinations) and its fallback price, as ``pol`` and ``fb``."""
    return f"""
  cells AS ({ips_from(src)}),
  pol AS (
    SELECT day_num AS day, hour, is_holiday, is_weekend, page_type, ad_position, upr, est_cost, weight FROM cells
    QUALIFY row_number() OVER (PARTITION BY day_num, hour, is_holiday, is_weekend, page_type, ad_position
                               ORDER BY est_cost, upr) = 1
  ),
  fb AS (
    SELECT upr FROM (SELECT upr, sum(est_cost * weight) / sum(weight) AS c FROM cells GROUP BY upr)
    QUALIFY row_number() OVER (ORDER BY c, upr) = 1
  )
"""


SCORING_FEATURES = featured(
    "SELECT DISTINCT date, adunit, hour FROM scoring_contexts "
    "WHERE date IS NOT NULL AND adunit IS NOT NULL AND hour IS NOT NULL"
)

PRICED = f"""
WITH {policy_from("(SELECT DISTINCT * FROM feedback_log)")},
ctx AS ({SCORING_FEATURES})
SELECT c.date, c.adunit, c.day_num AS day, c.hour, coalesce(pol.upr, (SELECT upr FROM fb)) AS upr
FROM ctx c LEFT JOIN pol ON c.day_num = pol.day AND c.hour = pol.hour AND c.is_holiday = pol.is_holiday
  AND c.is_weekend = pol.is_weekend AND c.page_type = pol.page_type AND c.ad_position = pol.ad_position
"""


def slots_from(src: str) -> str:
    """Slot prices that the distinct rows of ``src`` support, without the fallback price."""
    return f"""
WITH {policy_from(f"(SELECT DISTINCT * FROM {src})")},
ctx AS ({SCORING_FEATURES}),
priced AS (
  SELECT c.date, c.adunit, c.day_num AS day, c.hour, pol.upr
  FROM ctx c JOIN pol ON c.day_num = pol.day AND c.hour = pol.hour AND c.is_holiday = pol.is_holiday
    AND c.is_weekend = pol.is_weekend AND c.page_type = pol.page_type AND c.ad_position = pol.ad_position
)
SELECT adunit, day, hour, upr FROM priced
QUALIFY row_number() OVER (PARTITION BY adunit, day, hour ORDER BY date, upr) = 1
"""


PRICE_SCHEDULE_CHANGES = f"""
WITH o AS ({slots_from("(SELECT * FROM feedback_log WHERE loaded_at < (SELECT max(loaded_at) FROM feedback_log) - INTERVAL 28 DAY)")}),
n AS ({slots_from("feedback_log")})
SELECT coalesce(n.adunit, o.adunit) AS adunit, coalesce(n.day, o.day) AS day, coalesce(n.hour, o.hour) AS hour,
       o.upr AS previous_upr, n.upr AS upr,
       CASE WHEN o.upr IS NULL THEN 'added' WHEN n.upr IS NULL THEN 'removed'
            WHEN o.upr <> n.upr THEN 'changed' ELSE 'unchanged' END AS change
FROM o FULL OUTER JOIN n ON o.adunit = n.adunit AND o.day = n.day AND o.hour = n.hour
"""

SLOTS = f"""
SELECT adunit, day, hour, date, upr, count(*) OVER (PARTITION BY adunit, day, hour) AS dates_in_slot
FROM ({PRICED})
QUALIFY row_number() OVER (PARTITION BY adunit, day, hour ORDER BY date, upr) = 1
"""

HOURLY_PRICE_LISTS = f"""
SELECT adunit, day, list(hour ORDER BY hour) AS hours, list(upr ORDER BY hour) AS prices
FROM ({SLOTS}) GROUP BY adunit, day
"""

RECOMMEND_PRICES = f"""
SELECT adunit, list(prices ORDER BY day) AS collated_uprs FROM ({HOURLY_PRICE_LISTS}) GROUP BY adunit
"""

SORT_SLOTS = f"""
SELECT row_number() OVER (ORDER BY adunit, day, hour) AS position, adunit, day, hour, upr FROM ({SLOTS})
"""

PREVIEW_SLOTS = f"SELECT * FROM ({SORT_SLOTS}) WHERE position <= 20"

DENSE_PRICE_SCHEDULE = f"""
WITH s AS ({SLOTS}),
units AS (
  SELECT adunit, CAST(count(*) FILTER (WHERE hour NOT BETWEEN 0 AND 23) AS INT) AS dropped_slots FROM s GROUP BY adunit
),
cells AS (
  SELECT u.adunit, d.d, h.h, s.upr
  FROM units u CROSS JOIN range(7) d(d) CROSS JOIN range(24) h(h)
  LEFT JOIN s ON s.adunit = u.adunit AND s.day = d.d AND s.hour = h.h
),
days AS (SELECT adunit, d, list(upr ORDER BY h) AS hours, count(upr) AS filled FROM cells GROUP BY adunit, d)
SELECT days.adunit, list(hours ORDER BY d) AS grid, CAST(sum(filled) AS INT) AS filled, max(units.dropped_slots) AS dropped_slots
FROM days JOIN units ON days.adunit = units.adunit GROUP BY days.adunit
"""

RUN_CONTEXTS = f"SELECT count(*) AS contexts FROM ({PRICED})"

CODED_SCORING = f"""
SELECT c.date, c.adunit, c.hour, c.day_num AS day, c.page_type, c.ad_position, c.is_holiday, c.is_weekend,
       pt.code AS page_type_code, ap.code AS ad_position_code, ho.code AS is_holiday_code, we.code AS is_weekend_code
FROM ({SCORING_FEATURES}) c
LEFT JOIN (SELECT value, code FROM feature_codes WHERE feature = 'page_type') pt ON c.page_type = pt.value
LEFT JOIN (SELECT value, code FROM feature_codes WHERE feature = 'ad_position') ap ON c.ad_position = ap.value
LEFT JOIN (SELECT value, code FROM feature_codes WHERE feature = 'is_holiday') ho ON c.is_holiday = ho.value
LEFT JOIN (SELECT value, code FROM feature_codes WHERE feature = 'is_weekend') we ON c.is_weekend = we.value
"""

PREPARE_SCORING_SET = f"""
SELECT date, adunit, day, hour, is_holiday_code, is_weekend_code, page_type_code, ad_position_code FROM ({CODED_SCORING})
"""

EXPORT_SCORING_EXAMPLES = f"""
SELECT date, adunit, hour,
       '| ' || day || ' ' || hour || ' ' || is_holiday_code || ' ' || is_weekend_code || ' ' || page_type_code || ' ' || ad_position_code AS line
FROM ({CODED_SCORING})
WHERE is_holiday_code IS NOT NULL AND is_weekend_code IS NOT NULL AND page_type_code IS NOT NULL AND ad_position_code IS NOT NULL
"""

TRAINING_SET = f"""
WITH t AS ({training_from("(SELECT DISTINCT * FROM feedback_log)")}),
v AS (SELECT upr, CAST(row_number() OVER (ORDER BY upr) - 1 AS INT) AS action_id FROM (SELECT DISTINCT upr FROM t))
SELECT t.log_id, t.adunit, t.day_num AS day, t.hour,
       ho.code AS is_holiday_code, we.code AS is_weekend_code, pt.code AS page_type_code, ap.code AS ad_position_code,
       t.upr, v.action_id, t.cost_e4 / 10000.0 AS cost, t.p AS action_probability, t.cost_e4,
       count(*) OVER (PARTITION BY t.adunit, t.hour, t.day_num, t.is_holiday, t.is_weekend, t.upr) AS n_price,
       count(*) OVER (PARTITION BY t.adunit, t.hour, t.day_num, t.is_holiday, t.is_weekend) AS n_context
FROM t JOIN v ON t.upr = v.upr
LEFT JOIN (SELECT value, code FROM feature_codes WHERE feature = 'page_type') pt ON t.page_type = pt.value
LEFT JOIN (SELECT value, code FROM feature_codes WHERE feature = 'ad_position') ap ON t.ad_position = ap.value
LEFT JOIN (SELECT value, code FROM feature_codes WHERE feature = 'is_holiday') ho ON t.is_holiday = ho.value
LEFT JOIN (SELECT value, code FROM feature_codes WHERE feature = 'is_weekend') we ON t.is_weekend = we.value
"""

PREPARE_TRAINING_SET = f"""
SELECT log_id, adunit, day, hour, is_holiday_code, is_weekend_code, page_type_code, ad_position_code,
       upr, action_id, cost, action_probability
FROM ({TRAINING_SET})
"""

EXPORT_TRAINING_EXAMPLES = f"""
SELECT log_id,
       action_id || ':' || CAST(CAST(cost_e4 AS DECIMAL(18, 0)) / 10000 AS DECIMAL(18, 4)) || ':' ||
       CAST(round(CAST(n_price AS DECIMAL(38, 18)) / CAST(n_context AS DECIMAL(38, 18)), 6) AS DECIMAL(12, 6)) ||
       ' | ' || day || ' ' || hour || ' ' || is_holiday_code || ' ' || is_weekend_code || ' ' || page_type_code || ' ' || ad_position_code AS line
FROM ({TRAINING_SET})
WHERE is_holiday_code IS NOT NULL AND is_weekend_code IS NOT NULL AND page_type_code IS NOT NULL AND ad_position_code IS NOT NULL
"""

RETRAIN_POLICY = f"""
WITH s AS ({TRAINING_SET}),
cells AS (
  SELECT day, hour, is_holiday_code, is_weekend_code, page_type_code, ad_position_code, upr,
         sum(1 / action_probability) AS weight, sum(cost / action_probability) / sum(1 / action_probability) AS est_cost
  FROM s GROUP BY ALL
),
v AS (SELECT upr, CAST(row_number() OVER (ORDER BY upr) - 1 AS INT) AS action_id FROM (SELECT DISTINCT upr FROM s))
SELECT c.day, c.hour, c.is_holiday_code, c.is_weekend_code, c.page_type_code, c.ad_position_code, v.action_id, c.upr
FROM cells c JOIN v ON c.upr = v.upr
QUALIFY row_number() OVER (PARTITION BY c.day, c.hour, c.is_holiday_code, c.is_weekend_code, c.page_type_code, c.ad_position_code
                           ORDER BY c.est_cost, c.upr) = 1
"""

INITIAL_TRAINING = f"""
WITH {policy_from("feedback_log")},
v AS ({ACTION_VOCABULARY})
SELECT pol.day, pol.hour, pol.is_holiday, pol.is_weekend, pol.page_type, pol.ad_position, v.action_id, pol.upr
FROM pol JOIN v ON pol.upr = v.upr
"""

POLICY_VALUE_ESTIMATE = f"""
WITH {policy_from("feedback_log")},
m AS (
  SELECT c.* FROM cells c JOIN pol ON c.day_num = pol.day AND c.hour = pol.hour AND c.is_holiday = pol.is_holiday
    AND c.is_weekend = pol.is_weekend AND c.page_type = pol.page_type AND c.ad_position = pol.ad_position AND c.upr = pol.upr
)
SELECT rows, logged_cost, matched_rows, policy_cost, logged_cost - policy_cost AS improvement FROM (
  SELECT (SELECT sum(n) FROM cells) AS rows,
         (SELECT CAST(sum(sum_cost_e4) AS DOUBLE) / sum(n) / 10000 FROM cells) AS logged_cost,
         (SELECT sum(n) FROM m) AS matched_rows,
         (SELECT sum(est_cost * weight) / sum(weight) FROM m) AS policy_cost)
"""

HOLDOUT_POLICY_EVALUATION = f"""
WITH {policy_from("(SELECT * FROM feedback_log WHERE date < DATE '2024-09-01')")},
ev AS ({ips_from("(SELECT * FROM feedback_log WHERE date >= DATE '2024-09-01')")}),
m AS (
  SELECT ev.* FROM ev LEFT JOIN pol ON ev.day_num = pol.day AND ev.hour = pol.hour AND ev.is_holiday = pol.is_holiday
    AND ev.is_weekend = pol.is_weekend AND ev.page_type = pol.page_type AND ev.ad_position = pol.ad_position
  WHERE ev.upr = coalesce(pol.upr, (SELECT upr FROM fb))
)
SELECT (SELECT sum(n) FROM cells) AS train_rows, (SELECT sum(n) FROM ev) AS eval_rows,
       (SELECT CAST(sum(sum_cost_e4) AS DOUBLE) / sum(n) / 10000 FROM ev) AS logged_cost,
       (SELECT sum(n) FROM m) AS matched_rows,
       (SELECT sum(est_cost * weight) / sum(weight) FROM m) AS policy_cost
"""

FEEDBACK_QUALITY_REPORT = f"""
WITH p AS (SELECT l.*, {PLACEMENT} FROM (SELECT *, string_split(adunit, '/') AS parts, len(string_split(adunit, '/')) - 1 AS n FROM feedback_log) l),
t AS (SELECT
  count(*) - count(DISTINCT log_id) AS repeated_row,
  count(*) FILTER (WHERE yield IS NULL OR isnan(yield) OR fill_rate IS NULL OR isnan(fill_rate)) AS null_or_nan_metric,
  count(*) FILTER (WHERE yield < 0) AS negative_yield,
  count(*) FILTER (WHERE fill_rate < 0 OR (fill_rate > 1 AND NOT isnan(fill_rate))) AS fill_rate_out_of_range,
  count(*) FILTER (WHERE hour IS NOT NULL AND hour NOT BETWEEN 0 AND 23) AS hour_out_of_range,
  count(*) FILTER (WHERE date IS NULL OR hour IS NULL OR adunit IS NULL OR upr IS NULL) AS null_key,
  count(*) FILTER (WHERE adunit IS NOT NULL AND page_type IS NULL) AS adunit_unparsed,
  count(*) FILTER (WHERE adunit <> trim(adunit, E' \t\n\r\x0B\x0C')) AS adunit_untrimmed,
  count(*) FILTER (WHERE day IS NOT NULL AND date IS NOT NULL AND day <> isodow(date) - 1) AS day_mismatch
FROM p)
SELECT 'repeated_row' AS "check", repeated_row AS failing_rows FROM t UNION ALL
SELECT 'null_or_nan_metric', null_or_nan_metric FROM t UNION ALL
SELECT 'negative_yield', negative_yield FROM t UNION ALL
SELECT 'fill_rate_out_of_range', fill_rate_out_of_range FROM t UNION ALL
SELECT 'hour_out_of_range', hour_out_of_range FROM t UNION ALL
SELECT 'null_key', null_key FROM t UNION ALL
SELECT 'adunit_unparsed', adunit_unparsed FROM t UNION ALL
SELECT 'adunit_untrimmed', adunit_untrimmed FROM t UNION ALL
SELECT 'day_mismatch', day_mismatch FROM t
"""

CALENDAR_REWARD_PROFILE = f"""
SELECT page_type, day_num AS day, hour, is_holiday, count(*) AS rows, avg(reward) AS mean_reward,
       avg(fill_rate) AS mean_fill, avg(upr) AS mean_upr, count(DISTINCT adunit) AS adunits
FROM ({featured(USABLE)}) GROUP BY page_type, day_num, hour, is_holiday
"""

HOLIDAY_CALENDAR_FOR_LOG = """
WITH y AS (
  SELECT CAST(range AS INT) AS year FROM range(
    (SELECT min(year(date)) FROM feedback_log), (SELECT max(year(date)) FROM feedback_log) + 1)
),
c AS (
  SELECT year, year % 19 AS a, year // 100 AS b, year % 100 AS cc FROM y
),
e1 AS (SELECT *, b // 4 AS d, b % 4 AS e, (b + 8) // 25 AS f, cc // 4 AS i, cc % 4 AS k FROM c),
e2 AS (SELECT *, (b - f + 1) // 3 AS g FROM e1),
e3 AS (SELECT *, (19 * a + b - d - g + 15) % 30 AS h FROM e2),
e4 AS (SELECT *, (32 + 2 * e + 2 * i - h - k) % 7 AS l FROM e3),
e5 AS (SELECT *, (a + 11 * h + 22 * l) // 451 AS m FROM e4),
easter AS (
  SELECT year, make_date(year, CAST((h + l - 7 * m + 114) // 31 AS INT), CAST((h + l - 7 * m + 114) % 31 + 1 AS INT)) AS es FROM e5
)
SELECT make_date(year, 1, 1) AS date, 'New Year' AS holiday FROM easter UNION ALL
SELECT CAST(es - INTERVAL 2 DAY AS DATE), 'Good Friday' FROM easter UNION ALL
SELECT es, 'Easter Sunday' FROM easter UNION ALL
SELECT CAST(es + INTERVAL 1 DAY AS DATE), 'Easter Monday' FROM easter UNION ALL
SELECT CASE WHEN isodow(make_date(year, 4, 27)) = 7 THEN make_date(year, 4, 26) ELSE make_date(year, 4, 27) END, 'King''s Day' FROM easter UNION ALL
SELECT make_date(year, 5, 5), 'Liberation Day' FROM easter UNION ALL
SELECT CAST(es + INTERVAL 39 DAY AS DATE), 'Ascension Day' FROM easter UNION ALL
SELECT CAST(es + INTERVAL 49 DAY AS DATE), 'Whit Sunday' FROM easter UNION ALL
SELECT CAST(es + INTERVAL 50 DAY AS DATE), 'Whit Monday' FROM easter UNION ALL
SELECT make_date(year, 12, 25), 'Christmas Day' FROM easter UNION ALL
SELECT make_date(year, 12, 26), 'Second Christmas Day' FROM easter
"""

UNSEEN_FEATURE_VALUES = f"""
WITH log_rows AS ({featured(USABLE)}),
ctx_rows AS ({featured("SELECT * FROM scoring_contexts WHERE date IS NOT NULL AND adunit IS NOT NULL AND hour IS NOT NULL")}),
stacked AS (
  SELECT 'log' AS source, 'page_type' AS feature, page_type AS value, adunit FROM log_rows UNION ALL
  SELECT 'log', 'ad_position', ad_position, adunit FROM log_rows UNION ALL
  SELECT 'log', 'is_holiday', is_holiday, adunit FROM log_rows UNION ALL
  SELECT 'log', 'is_weekend', is_weekend, adunit FROM log_rows UNION ALL
  SELECT 'contexts', 'page_type', page_type, adunit FROM ctx_rows UNION ALL
  SELECT 'contexts', 'ad_position', ad_position, adunit FROM ctx_rows UNION ALL
  SELECT 'contexts', 'is_holiday', is_holiday, adunit FROM ctx_rows UNION ALL
  SELECT 'contexts', 'is_weekend', is_weekend, adunit FROM ctx_rows
)
SELECT source, feature, value, count(*) AS rows, count(DISTINCT adunit) AS adunits
FROM stacked s
WHERE NOT EXISTS (SELECT 1 FROM feature_codes f WHERE f.feature = s.feature AND f.value = s.value)
GROUP BY source, feature, value
"""

ADUNIT_MONTHLY_TREND = f"""
SELECT adunit, month, rows, mean_upr, mean_reward, prices_tried,
       mean_reward - lag(mean_reward) OVER (PARTITION BY adunit ORDER BY month) AS reward_change
FROM (
  SELECT adunit, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS rows, avg(upr) AS mean_upr,
         avg(reward) AS mean_reward, count(DISTINCT upr) AS prices_tried
  FROM ({USABLE}) GROUP BY ALL)
"""

ORACLE_SQL = {
}
