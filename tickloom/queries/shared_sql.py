"""Shared fragments for the SQL specifications, mostly common table expressions (CTEs)."""

# Convert input timestamps to naive UTC so results do not depend on the session time zone.
TICKS_CTE = """
t AS (SELECT * REPLACE (timezone('UTC', ts) AS ts, timezone('UTC', landed_at) AS landed_at)
      FROM ticks),
usable AS (SELECT *, date_trunc('hour', ts) AS hour_ts FROM t
           WHERE symbol IS NOT NULL AND ts IS NOT NULL),
quotes AS (SELECT *, (ask_price::DECIMAL(38, 8) + bid_price) * 0.5 AS mid FROM usable
           WHERE bid_price > 0 AND ask_price >= bid_price)"""

STORED_HOURS_CTE = """
stored AS (
  SELECT row_version, venue, symbol, timezone('UTC', hour_ts) AS hour_ts, hour_idx,
         if(isnan(ask_price), NULL, ask_price) AS ask_price,
         if(isnan(bid_price), NULL, bid_price) AS bid_price,
         if(isnan(last_price), NULL, last_price) AS last_price
  FROM hourly_prices),
newest AS (
  SELECT * FROM stored
  QUALIFY row_version = max(row_version) OVER (PARTITION BY venue, symbol, hour_ts))"""

HOURLY_COLUMNS = "venue, symbol, hour_ts, hour_idx, ask_price, bid_price, last_price"
IN_VALID_MILLIS_RANGE = "BETWEEN 0 AND 253402300799999"


def format_per_price(template: str) -> str:
    """Format ``template`` with each price column as ``{p}`` and join the results with commas."""
    return ", ".join(
        template.format(p=column) for column in ("ask_price", "bid_price", "last_price")
    )


MEAN_PRICE_EXPRS = format_per_price("sum({p})::DOUBLE / count({p}) AS {p}")

POSITIVE_PRICES_CTE = """
priced AS (SELECT venue, symbol, hour_ts, sum(last_price)::DOUBLE / count(*) AS price
           FROM usable WHERE last_price > 0 GROUP BY ALL)"""


def price(text_expr: str) -> str:
    """Build SQL that parses ``text_expr`` as a decimal price, yielding NULL if it is invalid."""
    number_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return (
        f"CASE WHEN regexp_full_match({text_expr}, '{number_pattern}') "
        f"THEN try_cast(trim({text_expr}) AS DECIMAL(18, 8)) END"
    )


def build_hourly_grid_cte(name: str, source: str, anchored: bool) -> str:
    """Build a CTE with an indexed hourly grid of unfilled means for each series in ``source``."""
    start_expr = "min(ts)" if anchored else "date_trunc('hour', min(ts))"
    return f"""
{name} AS (
  WITH timed AS (SELECT * FROM {source} WHERE symbol IS NOT NULL AND ts IS NOT NULL),
  steps AS (SELECT venue, symbol, generate_series({start_expr}, max(ts), INTERVAL 1 HOUR) AS instants
            FROM timed GROUP BY venue, symbol),
  spine AS (SELECT venue, symbol, date_trunc('hour', unnest(instants)) AS hour_ts FROM steps),
  means AS (SELECT venue, symbol, date_trunc('hour', ts) AS hour_ts, count(*) AS n, {MEAN_PRICE_EXPRS}
            FROM timed GROUP BY ALL)
  SELECT venue, symbol, hour_ts,
         row_number() OVER (PARTITION BY venue, symbol ORDER BY hour_ts) AS hour_idx,
         ask_price, bid_price, last_price, coalesce(n, 0) AS tick_count
  FROM spine LEFT JOIN means USING (venue, symbol, hour_ts))"""


def build_interpolation_cte(
    name: str, source: str, partition_by: str, position: str = "hour_idx"
) -> str:
    """Build a CTE that linearly interpolates null prices in ``source`` within each partition."""
    observed_pos = f"CASE WHEN {{p}} IS NOT NULL THEN {position} END"
    v0, v1 = (
        f"last_value({{p}} IGNORE NULLS) OVER {window}" for window in ("up", "down")
    )
    i0 = f"max({observed_pos}) OVER up"
    i1 = f"min({observed_pos}) OVER down"
    interpolated = (
        f"{v0} + ({v1} - {v0}) / nullif({i1} - {i0}, 0) * ({position} - {i0})"
    )
    return f"""
{name} AS (
  SELECT * REPLACE ({format_per_price(f"coalesce({{p}}, {interpolated}, {v0}) AS {{p}}")}) FROM {source}
  WINDOW up AS (PARTITION BY {partition_by} ORDER BY {position} ROWS UNBOUNDED PRECEDING),
         down AS (PARTITION BY {partition_by} ORDER BY {position} DESC ROWS UNBOUNDED PRECEDING))"""


def build_standard_series_cte(name: str, source: str) -> str:
    """Build CTEs that define ``name`` as the standard hourly series of the ticks in ``source``."""
    return f"""{build_hourly_grid_cte(f"{name}_grid", source, anchored=True)},
{build_interpolation_cte(f"{name}_paged", f"{name}_grid", "venue, symbol, (hour_idx - 1) // 1000")},
{name} AS (
  SELECT {HOURLY_COLUMNS} FROM {name}_paged WHERE venue = 'spot'
  UNION ALL
  SELECT venue, symbol, hour_ts, hour_idx, {format_per_price("coalesce({p}, 0)")}
  FROM {name}_grid WHERE venue = 'perp')"""


FRESH_HOURS_CTE = f"{TICKS_CTE}, {build_standard_series_cte('fresh', 't')}"
CORRECTED_HOURS_CTE = f"""{build_hourly_grid_cte("covering", "t", anchored=False)},
{build_interpolation_cte("corrected", "covering", "venue, symbol")}"""

RESPONSES_CTE = f"""
polls AS MATERIALIZED (
  SELECT row_number() OVER () AS delivery, venue, poll_id, symbol,
         timezone('UTC', landed_at) AS landed_at, body,
         CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END
           AS doc
  FROM (SELECT 'spot' AS venue, * FROM spot_polls UNION ALL SELECT 'perp', * FROM perp_polls)),
listed AS (
  SELECT * FROM (
    SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (SELECT *, CASE venue WHEN 'spot' THEN json_extract(doc, '$.trades[*]')
                               ELSE json_extract(doc, '$.instruments[*]') END AS items FROM polls))
  WHERE json_type(item) = 'OBJECT'),
usable_trades AS (
  SELECT *, try_cast(item ->> 'time' AS BIGINT) AS millis FROM listed
  WHERE venue = 'spot' AND json_type(item, 'time') IN ('BIGINT', 'UBIGINT')
    AND millis {IN_VALID_MILLIS_RANGE}),
instruments AS (
  SELECT *, CASE WHEN json_type(item, 'symbol') = 'VARCHAR' THEN item ->> 'symbol' END AS own_symbol
  FROM listed WHERE venue = 'perp')"""

NEW_TICKS_CTE = rf"""{RESPONSES_CTE},
new_ticks AS (
  SELECT poll_id, venue, symbol, epoch_ms(millis) AS ts,
         {price("(doc ->> '$.quote.askPrice')")} AS ask_price,
         {price("(doc ->> '$.quote.bidPrice')")} AS bid_price,
         {price("(item ->> 'price')")} AS last_price, landed_at
  FROM usable_trades SEMI JOIN watchlist USING (venue, symbol)
  WHERE json_type(doc, 'quote') = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY delivery ORDER BY millis DESC, place DESC) = 1
  UNION ALL
  SELECT poll_id, venue, coalesce(own_symbol, symbol),
         CASE WHEN regexp_matches(item ->> 'timestamp', '^\d{{4}}-\d\d-\d\dT\d\d:\d\d') THEN
           timezone('UTC', try_cast(
             regexp_replace(item ->> 'timestamp', '(T[0-9:.]+)$', '\1Z') AS TIMESTAMPTZ)) END,
         {price("(item ->> 'askPrice')")}, {price("(item ->> 'bidPrice')")},
         {price("(item ->> 'lastPrice')")}, landed_at
  FROM instruments SEMI JOIN watchlist USING (venue, symbol))"""

REPLIES_CTE = f"""
appearances AS (
  SELECT reply_id, poll_id, symbol, landed_at, place, trade.trade_id,
         CASE WHEN trade.time_ms {IN_VALID_MILLIS_RANGE} THEN epoch_ms(trade.time_ms) END AS ts,
         {price("trade.price")} AS price, {price("trade.qty")} AS qty
  FROM (SELECT *, unnest(trades) AS trade, generate_subscripts(trades, 1) AS place
        FROM trade_replies)),
tape AS (
  SELECT symbol, trade_id, ts, price, qty, count(*) OVER same AS copies FROM appearances
  WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
  WINDOW same AS (PARTITION BY symbol, trade_id)
  QUALIFY row_number() OVER (same ORDER BY reply_id DESC, place DESC) = 1),
best AS (
  SELECT reply_id, poll_id, symbol, landed_at, {price("best_quote.ask_price")} AS ask_price,
         {price("best_quote.bid_price")} AS bid_price
  FROM quote_replies WHERE best_quote IS NOT NULL)"""
