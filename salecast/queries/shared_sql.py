"""Common table expressions (CTEs) shared by the SQL statements of several queries."""

CLEAN_TRADES = """
clean_trades AS (
    SELECT * REPLACE (if(isnan(price), NULL, price) AS price, if(isnan(amount), NULL, amount) AS amount) FROM trades
)"""

CLEAN_QUOTES = """
clean_quotes AS (
    SELECT * REPLACE (if(isnan(price), NULL, price) AS price, if(isnan(cbot), NULL, cbot) AS cbot) FROM market_quotes
)"""

JOIN_CONDITION = """
    t.trade_date IS NOT DISTINCT FROM q.quote_date AND t.product IS NOT DISTINCT FROM q.product
    AND t.origin_city IS NOT DISTINCT FROM q.origin_city AND t.origin_state IS NOT DISTINCT FROM q.origin_state"""

MERGED = f"""{CLEAN_TRADES}, {CLEAN_QUOTES},
merged AS (
    SELECT t.*, q.quote_id, q.company AS market_company, q.destination_city, q.destination_state,
           q.price AS market_price, q.cbot, q.loaded_at AS quote_loaded_at
    FROM clean_trades t LEFT JOIN clean_quotes q ON {JOIN_CONDITION}
)"""

CALENDAR = """
bounds AS (SELECT min(trade_date) AS first_date, max(trade_date) AS last_date FROM trades),
calendar AS (
    SELECT first_date + day_no::INT AS trade_date, day_no::INT AS day_no,
           (last_date - first_date + 1) * 4 // 5 AS n_train,
           CASE WHEN day_no < n_train THEN 'train' ELSE 'test' END AS split
    FROM (SELECT *, unnest(range(last_date - first_date + 1)) AS day_no FROM bounds)
)"""

SALES = """
sales AS (
    SELECT DISTINCT trade_date, company FROM trades
    WHERE amount > 0 AND NOT isnan(amount) AND trade_date IS NOT NULL AND company IS NOT NULL
)"""

TOP_PRODUCTS = """
top_products AS (
    SELECT product, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, product)::INT AS product_rank
    FROM merged WHERE product IS NOT NULL GROUP BY product QUALIFY product_rank <= 5
)"""

POLLS = r"""
documents AS (
    SELECT DISTINCT poll_id, ts, CASE WHEN http_status < 400 AND json_valid(payload) THEN payload END AS document
    FROM fx_quotes
),
polls AS (
    SELECT poll_id, ts, json_extract_string(document, '$.USDBRL.bid') AS text,
           CASE WHEN json_type(document, '$.USDBRL.bid') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  OR regexp_full_match(text, '-?\d+(\.\d+)?') THEN try_cast(text AS DOUBLE) END AS bid
    FROM documents
),
current_rate AS (
    SELECT max(poll_id) AS poll_id, coalesce(max(bid), 5.0) AS rate, max(bid) IS NULL AS fallback
    FROM (SELECT * FROM polls ORDER BY ts DESC, poll_id DESC LIMIT 1)
)"""

SCORES = f"""{SALES},
scores AS (
    SELECT DISTINCT run_id, fold, score_date, l.company, probability, (s.company IS NOT NULL)::INT AS label,
           (probability > 0.5)::INT AS predicted
    FROM score_log l LEFT JOIN sales s ON s.trade_date = l.score_date AND s.company = l.company
    WHERE NOT isnan(probability) AND score_date <= (SELECT max(trade_date) FROM trades)
)"""

# Aggregate expressions; the input must have `predicted` and `label` columns.
CLASSIFICATION_METRICS = """
    count(*) FILTER (predicted = 1 AND label = 1) AS tp,
    count(*) FILTER (predicted = 1 AND label = 0) AS fp,
    count(*) FILTER (predicted = 0 AND label = 1) AS fn,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

# The CTEs below read `history`: merged rows tagged with a `scenario` number. Scenarios are computed independently,
# so each future date has its own history.
KNOWN_HISTORY = f"{MERGED}, history AS (SELECT 0 AS scenario, * FROM merged)"

LAST_ROW = """
last_row AS (
    SELECT * FROM merged WHERE trade_date IS NOT NULL ORDER BY trade_date DESC, txn_id DESC, quote_id DESC LIMIT 1
)"""

NEXT_DAY_HISTORY = f"""{MERGED}, {LAST_ROW},
history AS (
    SELECT 1 AS scenario, * FROM merged UNION ALL SELECT 1, * REPLACE (trade_date + 1 AS trade_date) FROM last_row
)"""

DAILY = """
daily AS (
    SELECT scenario, trade_date, coalesce(sum(amount), 0) AS total_amount, avg(price) AS avg_price,
           count(DISTINCT product) AS n_products, count(amount) AS n_trades,
           (isodow(trade_date) - 1)::INT AS weekday, month(trade_date)::INT AS month,
           quarter(trade_date)::INT AS quarter, count(DISTINCT origin_state) AS n_origin_states,
           avg(price - cbot) AS avg_spread, count(DISTINCT (origin_city, destination_city)) AS n_routes,
           avg(amount) AS avg_amount
    FROM history WHERE trade_date IS NOT NULL GROUP BY scenario, trade_date
)"""

ROLLING = """
rolling AS (
    SELECT *, sum(amount) OVER far AS sum_30, avg(amount) OVER far AS mean_30,
           coalesce(stddev_samp(amount) OVER far, 0) AS std_30, avg(amount) OVER near AS mean_7,
           mean_7 - mean_30 AS trend,
           max(trade_date) OVER (PARTITION BY scenario, company) - trade_date AS days_to_last
    FROM history WHERE trade_date IS NOT NULL AND company IS NOT NULL
    WINDOW far AS (PARTITION BY scenario, company ORDER BY trade_date, txn_id, quote_id ROWS 29 PRECEDING),
           near AS (PARTITION BY scenario, company ORDER BY trade_date, txn_id, quote_id ROWS 6 PRECEDING)
),
rolling_summary AS (
    SELECT scenario, trade_date, avg(mean_30) AS avg_mean_30, avg(std_30) AS avg_std_30, avg(trend) AS avg_trend,
           avg(days_to_last) AS avg_days_to_last
    FROM (SELECT DISTINCT scenario, trade_date FROM history WHERE trade_date IS NOT NULL)
    LEFT JOIN rolling USING (scenario, trade_date) GROUP BY scenario, trade_date
)"""

PANEL = """
company_days AS (
    SELECT scenario, trade_date, company, coalesce(sum(amount), 0) AS amount, max(amount) > 0 AS any_sale
    FROM history WHERE trade_date IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT scenario, trade_date, company, amount, coalesce(any_sale::INT, 0) AS sold, day_amount,
           dense_rank() OVER (PARTITION BY scenario ORDER BY trade_date) AS day_no
    FROM (SELECT scenario, trade_date, sum(amount) AS day_amount FROM company_days GROUP BY ALL)
    JOIN (SELECT DISTINCT scenario, company FROM company_days WHERE company IS NOT NULL) USING (scenario)
    LEFT JOIN company_days USING (scenario, trade_date, company)
),
panel AS (
    SELECT *, coalesce(CASE WHEN day_amount = 0 THEN amount > 0 ELSE amount / day_amount > 0.5 END::INT, 0) AS dominant,
           lag(sold, 1, 0) OVER in_time AS sold_prev,
           coalesce(day_no - max(day_no) FILTER (sold = 1) OVER in_time, -1)::INT AS since_sale,
           (sum(sold) OVER recent)::INT AS sale_freq_7, (count(amount) OVER recent)::INT AS active_days,
           coalesce(avg(amount) OVER recent, 0) AS avg_amount_7
    FROM grid
    WINDOW in_time AS (PARTITION BY scenario, company ORDER BY trade_date),
           recent AS (PARTITION BY scenario, company ORDER BY trade_date ROWS 6 PRECEDING)
)"""

# Also requires `share_products`, the products to compute shares for.
SHARES = """
shares AS (
    SELECT scenario, trade_date, p.product,
           count(amount) FILTER (h.product = p.product)
               / nullif(count(amount) FILTER (h.product IS NOT NULL), 0) AS share
    FROM history h, share_products p WHERE trade_date IS NOT NULL GROUP BY ALL
)"""

# One row per scenario, trading day and feature; `position` sorts the features into training order.
FEATURES = f"""{DAILY}, {ROLLING}, {PANEL}, {SHARES},
features AS (
    SELECT scenario, trade_date,
           unnest(['total_amount', 'avg_price', 'n_products', 'n_trades', 'weekday', 'month', 'quarter']) AS feature,
           unnest([total_amount, avg_price, n_products, n_trades, weekday, month, quarter]::DOUBLE[]) AS value,
           (1, '', unnest(range(7))) AS position
    FROM daily
    UNION ALL
    SELECT scenario, trade_date, 'share:' || product, share, (2, '', product_rank)
    FROM shares JOIN share_products USING (product)
    UNION ALL
    SELECT scenario, trade_date, unnest(['n_origin_states', 'avg_spread', 'n_routes', 'avg_amount']),
           unnest([n_origin_states, avg_spread, n_routes, avg_amount]::DOUBLE[]), (3, '', unnest(range(4)))
    FROM daily
    UNION ALL
    SELECT scenario, trade_date,
           unnest(['amount:', 'sold_prev:', 'since_sale:', 'sale_freq_7:', 'avg_amount_7:', 'dominant:']) || company,
           unnest([amount, sold_prev, since_sale, sale_freq_7, avg_amount_7, dominant]::DOUBLE[]),
           (4, company, unnest(range(6)))
    FROM panel
    UNION ALL
    SELECT scenario, trade_date, unnest(['avg_mean_30', 'avg_std_30', 'avg_trend', 'avg_days_to_last']),
           unnest([avg_mean_30, avg_std_30, avg_trend, avg_days_to_last]), (5, '', unnest(range(4)))
    FROM rolling_summary
)"""

LATEST_MODEL = """
models AS (SELECT * FROM saved_models WHERE starts_with(model_name, 'model_') ORDER BY model_name DESC LIMIT 1)"""

# Also requires `models`, the model manifests to use.
MODEL_INPUTS = f"""
share_products AS (SELECT DISTINCT unnest(products) AS product, 0 AS product_rank FROM models), {FEATURES},
inputs AS MATERIALIZED (
    SELECT model_id, scenario, trade_date, feature, value
    FROM (SELECT model_id, products, unnest(features) AS feature FROM models) JOIN features USING (feature)
    WHERE NOT starts_with(feature, 'share:') OR list_contains(products, feature[7:])
)"""

# Also requires `targets`, the scenarios and dates to score. The statement must start with `WITH RECURSIVE`.
PROBABILITIES = f"""{MODEL_INPUTS},
tree_nodes AS MATERIALIZED (
    SELECT tree_id, unnest(range(len(nodes))) AS place, unnest(nodes) AS node FROM model_trees
),
walk AS (
    SELECT scenario, trade_date, model_id, company, tree_id, 0 AS place
    FROM targets, (SELECT * FROM model_trees SEMI JOIN models USING (model_id))
    UNION ALL
    SELECT w.scenario, w.trade_date, w.model_id, w.company, w.tree_id,
           CASE WHEN value IS NULL THEN node.missing WHEN value < node.cut THEN node.below ELSE node.above END
    FROM walk w JOIN tree_nodes n ON n.tree_id = w.tree_id AND n.place = w.place AND node.leaf IS NULL
    LEFT JOIN inputs i ON i.model_id = w.model_id AND i.scenario = w.scenario AND i.trade_date = w.trade_date
                      AND i.feature = node.feature
),
margins AS (
    SELECT scenario, trade_date, model_id, company, sum(node.leaf) AS margin
    FROM walk JOIN tree_nodes USING (tree_id, place) GROUP BY ALL
),
probabilities AS (
    SELECT scenario, trade_date, model_id, company, 1 / (1 + exp(-coalesce(margin, 0))) AS probability
    FROM (SELECT * FROM targets, (SELECT model_id, unnest(companies) AS company FROM models))
    LEFT JOIN margins USING (scenario, trade_date, model_id, company)
)"""

REQUESTS = rf"""{CALENDAR},
requests AS (
    SELECT request_id,
           CASE WHEN regexp_full_match(date_text, ' *\d{{4}}-\d\d-\d\d *') AND trim(date_text) NOT LIKE '0000%'
                THEN try_cast(trim(date_text) AS DATE) END AS target_date,
           CASE WHEN target_date IS NULL THEN 'bad_format'
                WHEN first_date IS NULL OR target_date < first_date THEN 'unavailable'
                WHEN target_date > last_date THEN 'future' ELSE 'historical' END AS status,
           first_date, last_date
    FROM forecast_requests, bounds
)"""

# Each requested future date is scored on its own full copy of the history.
REQUEST_PREDICTIONS = f"""{MERGED}, {LAST_ROW}, {REQUESTS}, {LATEST_MODEL},
targets AS (
    SELECT DISTINCT greatest(target_date - last_date, 0)::INT AS scenario, target_date AS trade_date
    FROM requests WHERE status IN ('historical', 'future')
),
history AS (
    SELECT scenario, merged.* FROM (SELECT DISTINCT scenario FROM targets), merged
    UNION ALL
    SELECT scenario, last_row.* REPLACE (targets.trade_date AS trade_date) FROM targets, last_row WHERE scenario > 0
), {PROBABILITIES},
answers AS (
    SELECT request_id, company, 100 * probability AS probability_pct, target_date, status AS kind
    FROM requests JOIN probabilities ON trade_date = target_date
)"""
