"""What the reports compute, stated in plain SQL.

Each constant is a standalone query over the raw input tables (registered as
views under their table names) written for DuckDB. They state the reports'
semantics independently of the Spark jobs and are used to test them on
small tables. They are not used by the jobs themselves.
"""

# Unicode White_Space characters (the same class as the Spark jobs use).
_WS = r"[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_INT_TEXT = r"[+-]?[0-9]+"
_DEC_TEXT = r"[+-]?[0-9]+(\.[0-9]+)?"


def _str(key: str) -> str:
    return f"CASE WHEN json_type(jtxt, '$.{key}') = 'VARCHAR' THEN json_extract_string(jtxt, '$.{key}') END AS {key}"


def _int(key: str) -> str:
    return (f"CASE WHEN json_type(jtxt, '$.{key}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(jtxt, '$.{key}') AS INTEGER) END AS {key}")


def _num(key: str) -> str:
    return (f"CASE WHEN json_type(jtxt, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(json_extract_string(jtxt, '$.{key}') AS DOUBLE) END AS {key}")


_EVENT_DATE = (r"CASE WHEN json_type(jtxt, '$.event_date') = 'VARCHAR' "
               r"AND regexp_full_match(json_extract_string(jtxt, '$.event_date'), '\d{4}-\d{2}-\d{2}') "
               r"THEN TRY_CAST(json_extract_string(jtxt, '$.event_date') AS DATE) END AS event_date")

_FIELDS = ",\n    ".join([
    _EVENT_DATE, _str("id"), _str("text"), _str("lang"), _str("userid"), _str("name"), _str("screenName"),
    _str("location"), _int("followersCount"), _int("retweetCount"), _int("favoriteCount"), _str("Zipcode"),
    _str("ZipCodeType"), _str("City"), _str("State"), _num("lon"), _num("lat"),
])

# Records with a value, decoded; is_obj tells whether it is a JSON object.
RECORDS_CTE = """
rec AS (
  SELECT topic, "partition", "offset", "timestamp", key, value, try(decode(value)) AS txt
  FROM tweet_records WHERE value IS NOT NULL AND octet_length(value) > 0
),
rec_checked AS (
  SELECT *, coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false) AS is_obj
  FROM rec
),
rec_flagged AS (SELECT *, CASE WHEN is_obj THEN txt END AS jtxt FROM rec_checked),
msg_all AS (
  SELECT topic, "partition", "offset", "timestamp", value, txt, NOT is_obj AS malformed,
    """ + _FIELDS + """
  FROM rec_flagged
),
msg AS (SELECT * FROM msg_all WHERE NOT malformed)"""


def _with(body: str) -> str:
    return "WITH " + RECORDS_CTE + "\n" + body


_UTC_DAY = "(DATE '1970-01-01' + CAST(floor(epoch(\"timestamp\") / 86400) AS INTEGER))"


def _bucket(seconds: int, col: str = '"timestamp"') -> str:
    return f"to_timestamp(floor(epoch({col}) / {seconds}) * {seconds})"


# --- records --------------------------------------------------------------------

RECORD_AUDIT_SQL = """
SELECT topic, "partition", "offset", "timestamp" AS arrived_at,
       try(decode(key)) AS key_text, try(decode(value)) AS value_text
FROM tweet_records"""

LATEST_RECORDS_PREVIEW_SQL = """
SELECT topic, "partition", "offset", "timestamp" AS arrived_at,
       try(decode(key)) AS key_text, try(decode(value)) AS value_text
FROM tweet_records
ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC
LIMIT 20"""

REDELIVERED_RECORDS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies,
       count(DISTINCT {'k': key, 'v': value, 't': "timestamp"}) = 1 AS identical,
       min("timestamp") AS first_arrived_at
FROM tweet_records
GROUP BY topic, "partition", "offset"
HAVING count(*) > 1"""

BATCH_OFFSET_RANGES_SQL = f"""
SELECT {_bucket(300)} AS batch_start, topic, "partition", count(*) AS record_count,
       count(DISTINCT "offset") AS distinct_offsets, min("offset") AS min_offset, max("offset") AS max_offset
FROM tweet_records
GROUP BY ALL"""

MALFORMED_RECORDS_SQL = _with("""
SELECT topic, "partition", "offset", "timestamp" AS arrived_at, txt AS raw_value, 'malformed' AS reason
FROM rec_flagged WHERE NOT is_obj
UNION ALL
SELECT topic, "partition", "offset", "timestamp", try(decode(value)),
       CASE WHEN value IS NULL THEN 'null' ELSE 'empty' END
FROM tweet_records WHERE value IS NULL OR octet_length(value) = 0""")

MESSAGE_PARSE_SQL = _with("""
SELECT topic, "partition", "offset", "timestamp" AS arrived_at, event_date, id, text, lang, userid, name,
       screenName, location, followersCount, retweetCount, favoriteCount, Zipcode, ZipCodeType, City, State,
       malformed
FROM msg_all""")

# --- message reports ---------------------------------------------------------------------

LANG_BY_CITY_SQL = _with("""
SELECT City AS city, lang, count(*) AS message_count,
       count(*) / sum(count(*)) OVER (PARTITION BY City) AS share
FROM msg GROUP BY City, lang""")

CITY_HOURLY_TREND_SQL = _with(f"""
, hourly AS (SELECT City AS city, {_bucket(3600)} AS hour_start, count(*) AS message_count
             FROM msg GROUP BY ALL)
SELECT h.city, h.hour_start, h.message_count, coalesce(p.message_count, 0) AS previous_count,
       h.message_count - coalesce(p.message_count, 0) AS change
FROM hourly h LEFT JOIN hourly p
  ON h.city IS NOT DISTINCT FROM p.city AND p.hour_start = h.hour_start - INTERVAL 1 HOUR""")

CITY_SPELLING_VARIANTS_SQL = _with(f"""
, raw AS (SELECT City, count(*) AS n FROM msg WHERE City IS NOT NULL GROUP BY City)
SELECT lower(regexp_replace(City, '^{_WS}+|{_WS}+$', '', 'g')) AS normal_city,
       list_sort(list(City)) AS variants, sum(n) AS message_count
FROM raw GROUP BY 1 HAVING count(*) >= 2""")

RETWEET_RATE_BY_CITY_DAY_SQL = _with(f"""
SELECT City AS city, {_UTC_DAY} AS day, count(*) AS message_count,
       count(*) FILTER (WHERE retweetCount > 0) AS retweeted_count,
       count(*) FILTER (WHERE retweetCount > 0) / count(*) AS retweet_rate
FROM msg GROUP BY ALL""")

LATE_MESSAGES_SQL = _with(f"""
SELECT City AS city, CAST({_UTC_DAY} - event_date AS INTEGER) AS days_late, count(*) AS message_count,
       count(DISTINCT userid) AS users
FROM msg WHERE {_UTC_DAY} - event_date >= 1 GROUP BY ALL""")

USER_ACTIVITY_SQL = _with("""
SELECT userid, count(*) AS message_count, count(*) FILTER (WHERE retweetCount > 0) AS retweeted_messages,
       max(followersCount) AS max_followers, min("timestamp") AS first_arrived_at,
       max("timestamp") AS last_arrived_at
FROM msg WHERE userid IS NOT NULL GROUP BY userid""")

MESSAGE_WORD_COUNT_SQL = _with(f"""
, words AS (SELECT unnest(regexp_split_to_array(text, '{_WS}+')) AS word FROM msg WHERE text IS NOT NULL)
SELECT word, count(*) AS count FROM words WHERE word <> '' GROUP BY word""")

_BOX_HIT = "m.lon BETWEEN b.west AND b.east AND m.lat BETWEEN b.south AND b.north"

MESSAGES_IN_BOX_SQL = _with(f"""
SELECT m.id, m.City AS city, m.lon, m.lat, m."timestamp" AS arrived_at
FROM msg m JOIN geo_boxes b ON b.box_id = 1 AND b.west <= b.east AND b.south <= b.north AND {_BOX_HIT}""")

MESSAGES_BY_BOX_SQL = _with(f"""
SELECT b.box_id, b.town, count(m.txt) AS message_count, count(DISTINCT m.userid) AS users
FROM geo_boxes b LEFT JOIN msg m ON {_BOX_HIT}
WHERE b.west <= b.east AND b.south <= b.north
GROUP BY b.box_id, b.town""")

MESSAGE_INGEST_PUBLISH_SQL = _with(f"""
SELECT b.town AS key, m.txt AS value, 'town_messages' AS topic
FROM msg m JOIN geo_boxes b ON b.box_id = 1 AND b.west <= b.east AND b.south <= b.north AND {_BOX_HIT}""")

# --- streams (final table content) --------------------------------------------------

CITY_KPI_UPSERT_SQL = _with(f"""
SELECT {_bucket(300)} AS batch_start, City AS city, count(*) AS message_count, count(id) AS tweet_count,
       count(*) FILTER (WHERE retweetCount > 0) AS retweeted_count
FROM msg GROUP BY ALL""")

CITY_WINDOW_COUNTS_STREAM_SQL = _with(f"""
SELECT {_bucket(600)} AS window_start, {_bucket(600)} + INTERVAL 10 MINUTE AS window_end, City AS city,
       count(*) AS message_count, count(id) AS tweet_count,
       count(*) FILTER (WHERE retweetCount > 0) AS retweeted_count
FROM msg GROUP BY ALL""")

MESSAGE_DEDUP_STREAM_SQL = _with("""
SELECT id, min({'t': "timestamp", 'c': City}).c AS city, min("timestamp") AS first_arrived_at,
       count(*) AS copies
FROM msg WHERE id IS NOT NULL GROUP BY id""")

# --- retail sales ---------------------------------------------------------------------

SALES_CTE = f"""
WITH lines AS (
  SELECT orderlineid, orderid AS orderid_text, productid,
         CASE WHEN regexp_full_match(trim(orderid, ' '), '{_INT_TEXT}')
              THEN TRY_CAST(trim(orderid, ' ') AS BIGINT) END AS oid,
         CASE WHEN regexp_full_match(trim(numunits, ' '), '{_INT_TEXT}')
              THEN TRY_CAST(trim(numunits, ' ') AS INTEGER) END AS nu,
         CASE WHEN regexp_full_match(trim(totalprice, ' '), '{_DEC_TEXT}')
              THEN TRY_CAST(trim(totalprice, ' ') AS DECIMAL(18, 8)) END AS tp
  FROM order_lines
),
j AS (
  SELECT l.*, o.orderid, o.state, o.city, o.zipcode, o.orderdate, p.PRODUCTGROUPNAME AS productgroupname,
         CAST(l.nu AS DECIMAL(38, 0)) * l.tp AS amount
  FROM lines l JOIN shop_orders o ON l.oid = o.orderid JOIN products p ON l.productid = p.PRODUCTID
)"""

SALES_LINES_SQL = SALES_CTE + """
SELECT orderlineid, orderid, productid, state, city, zipcode, productgroupname, nu AS numunits,
       CAST(tp AS DOUBLE) AS line_total, CAST(amount AS DOUBLE) AS amount
FROM j"""

REVENUE_BY_CITY_SQL = SALES_CTE + """
SELECT state, city, CAST(sum(round(amount, 3)) AS DOUBLE) AS revenue FROM j GROUP BY state, city"""

SALES_REPORT_SQL = SALES_CTE + """
SELECT state, city, CAST(sum(round(amount, 0)) AS DOUBLE) AS revenue FROM j GROUP BY state, city"""

STATE_REVENUE_WINDOW_SQL = SALES_CTE + """
SELECT orderlineid, zipcode, productgroupname, state,
       CAST(sum(round(amount, 3)) OVER (PARTITION BY state) AS DOUBLE) AS state_revenue
FROM j"""

REVENUE_BY_PRODUCT_GROUP_SQL = SALES_CTE + """
SELECT state, productgroupname, count(*) AS lines, CAST(sum(nu) AS BIGINT) AS units,
       CAST(sum(round(amount, 3)) AS DOUBLE) AS revenue
FROM j GROUP BY state, productgroupname"""

TOP_PRODUCTS_BY_STATE_SQL = SALES_CTE + """
, per AS (SELECT state, productid, sum(round(amount, 3)) AS revenue FROM j WHERE amount IS NOT NULL
          GROUP BY state, productid),
ranked AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY revenue DESC, productid) AS rank FROM per)
SELECT state, CAST(rank AS INTEGER) AS rank, productid, CAST(revenue AS DOUBLE) AS revenue
FROM ranked WHERE rank <= 5"""

DAILY_REVENUE_BY_STATE_SQL = SALES_CTE + """
SELECT state, (DATE '1970-01-01' + CAST(floor(epoch(orderdate) / 86400) AS INTEGER)) AS order_day,
       count(*) AS lines, CAST(sum(round(amount, 3)) AS DOUBLE) AS revenue
FROM j WHERE orderdate IS NOT NULL GROUP BY ALL"""

ORPHAN_ORDER_LINES_SQL = f"""
WITH lines AS (
  SELECT orderlineid, orderid, productid,
         CASE WHEN regexp_full_match(trim(orderid, ' '), '{_INT_TEXT}')
              THEN TRY_CAST(trim(orderid, ' ') AS BIGINT) END AS oid
  FROM order_lines
), flags AS (
  SELECT orderlineid, orderid, productid,
         NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.orderid = l.oid) AS missing_order,
         NOT EXISTS (SELECT 1 FROM products p WHERE p.PRODUCTID = l.productid) AS missing_product
  FROM lines l
)
SELECT * FROM flags WHERE missing_order OR missing_product"""

# --- orders ------------------------------------------------------------------------------

REVENUE_BY_CAMPAIGN_SQL = """
SELECT campaignid, count(*) AS order_rows, count(DISTINCT orderid) AS orders, sum(totalprice) AS order_value,
       count(DISTINCT customerid) AS customers
FROM shop_orders GROUP BY campaignid"""

REVENUE_BY_PAYMENT_MONTH_SQL = """
SELECT paymenttype,
       CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(epoch(orderdate) / 86400) AS INTEGER)) AS DATE)
         AS month,
       count(*) AS order_rows, sum(totalprice) AS order_value, sum(totalprice) / count(totalprice) AS avg_value
FROM shop_orders WHERE orderdate IS NOT NULL GROUP BY ALL"""

CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT customerid, count(*) AS order_rows, count(DISTINCT orderid) AS orders, sum(totalprice) AS total_value,
       min(orderdate) AS first_order_at, max(orderdate) AS last_order_at
FROM shop_orders GROUP BY customerid"""

ORDER_ZIPCODE_CHECK_SQL = """
SELECT orderid, zipcode, coalesce(regexp_full_match(trim(zipcode, ' '), '[0-9]{5}'), false) AS zipcode_ok
FROM shop_orders"""

ORDER_UNITS_PER_LINE_SQL = """
SELECT orderid,
       CASE WHEN numorderlines = 0 THEN 0.0
            ELSE CAST(trunc(CAST(numunit AS DOUBLE) / numorderlines) AS DOUBLE) END AS units_per_line
FROM shop_orders"""

ORDER_TEN_MINUTE_WINDOWS_SQL = """
SELECT orderid, orderdate, to_timestamp(floor(epoch(orderdate) / 600) * 600) AS window_start,
       to_timestamp(floor(epoch(orderdate) / 600) * 600 + 600) AS window_end
FROM shop_orders WHERE orderdate IS NOT NULL"""

ORDERS_CLEAN_LOAD_SQL = """
WITH ok AS (
  SELECT orderid FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY orderid HAVING count(*) = 1
)
SELECT DISTINCT s.* FROM shop_orders s JOIN ok USING (orderid)"""

ORDERS_ORC_EXPORT_SQL = "SELECT * FROM shop_orders"

# --- invoices -------------------------------------------------------------------------------

_AMOUNT = (f"round(CAST(CASE WHEN regexp_full_match(trim(Quantity, ' '), '{_DEC_TEXT}') "
           f"THEN TRY_CAST(trim(Quantity, ' ') AS DECIMAL(18, 8)) END AS DECIMAL(38, 8)) * "
           f"CASE WHEN regexp_full_match(trim(UnitPrice, ' '), '{_DEC_TEXT}') "
           f"THEN TRY_CAST(trim(UnitPrice, ' ') AS DECIMAL(18, 8)) END, 2)")
_TS = (r"CASE WHEN regexp_full_match(InvoiceDate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') "
       r"THEN TRY_CAST(InvoiceDate AS TIMESTAMP) END")
_FILE_DATE = r"TRY_CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE)"

INVOICE_COUNTRY_REVENUE_SQL = f"""
SELECT Country AS country, count(*) AS lines, count(DISTINCT InvoiceNo) AS invoices,
       count(DISTINCT InvoiceNo) FILTER (WHERE starts_with(InvoiceNo, 'C')) AS cancelled_invoices,
       CAST(sum({_AMOUNT}) AS DOUBLE) AS revenue
FROM invoice_lines GROUP BY Country"""

INVOICE_CANCELLATIONS_SQL = f"""
SELECT _c0 AS client_id, count(DISTINCT InvoiceNo) AS cancelled_invoices, count(*) AS cancelled_lines,
       CAST(sum({_AMOUNT}) AS DOUBLE) AS cancelled_amount
FROM invoice_lines WHERE starts_with(InvoiceNo, 'C') AND _c0 IS NOT NULL GROUP BY _c0"""

CUSTOMER_INVOICE_RECENCY_SQL = f"""
SELECT _c0 AS client_id, max(CAST({_TS} AS DATE)) AS last_invoice_date,
       CAST(current_date - max(CAST({_TS} AS DATE)) AS INTEGER) AS recency_days,
       count(DISTINCT InvoiceNo) FILTER (WHERE NOT starts_with(InvoiceNo, 'C')) AS invoices,
       CAST(sum({_AMOUNT}) AS DOUBLE) AS spend
FROM invoice_lines WHERE _c0 IS NOT NULL GROUP BY _c0"""

INVOICE_DISCOUNT_TIERS_SQL = f"""
WITH a AS (SELECT Country, {_AMOUNT} AS amt FROM invoice_lines)
SELECT Country AS country,
       CASE WHEN amt < 15 THEN 0 WHEN amt BETWEEN 15 AND 20 THEN 3 WHEN amt > 20 THEN 4 END AS discount,
       count(*) AS lines, CAST(sum(amt) AS DOUBLE) AS amount
FROM a GROUP BY ALL"""

INVOICE_DAILY_TOTALS_SQL = f"""
SELECT {_FILE_DATE} AS file_date, count(*) AS lines, count(DISTINCT InvoiceNo) AS invoices,
       CAST(sum({_AMOUNT}) AS DOUBLE) AS revenue, count(*) FILTER (WHERE {_TS} IS NULL) AS unreadable_dates
FROM invoice_lines GROUP BY ALL"""

INVOICE_CALENDAR_SQL = f"""
WITH d AS (SELECT InvoiceNo, {_TS} AS ts FROM invoice_lines)
SELECT InvoiceNo AS invoice_no, ts AS invoice_ts, CAST(ts AS DATE) AS invoice_date,
       CAST(CAST(ts AS DATE) + INTERVAL 2 MONTH AS DATE) AS plus_2_months,
       CAST(ts AS DATE) + 30 AS plus_30_days, CAST(ts AS DATE) - 25 AS minus_25_days,
       CAST(current_date - CAST(ts AS DATE) AS INTEGER) AS age_days, quarter(ts) AS quarter,
       CAST(epoch(CAST(ts AS DATE)) AS BIGINT) AS epoch_seconds, strftime(ts, '%d-%m-%Y') AS date_text,
       strftime(CAST(current_date AS TIMESTAMP), '%d/%B/%Y %I:%M:%S') AS as_of_text
FROM d"""

INVOICE_DAILY_LOAD_SQL = f"""
SELECT CASE WHEN regexp_full_match(trim(_c0, ' '), '{_INT_TEXT}') THEN TRY_CAST(trim(_c0, ' ') AS BIGINT) END
         AS client_id,
       InvoiceNo AS invoice_no, coalesce(starts_with(InvoiceNo, 'C'), false) AS cancelled,
       StockCode AS stock_code, Description AS description,
       CASE WHEN regexp_full_match(trim(Quantity, ' '), '{_INT_TEXT}')
            THEN TRY_CAST(trim(Quantity, ' ') AS INTEGER) END AS quantity,
       CASE WHEN regexp_full_match(trim(InvoiceDate, ' '), '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
            THEN TRY_CAST(trim(InvoiceDate, ' ') AS TIMESTAMP) END AS invoice_ts,
       CASE WHEN regexp_full_match(trim(UnitPrice, ' '), '{_DEC_TEXT}')
            THEN TRY_CAST(trim(UnitPrice, ' ') AS DOUBLE) END AS unit_price,
       Country AS country, {_FILE_DATE} AS file_date
FROM invoice_lines"""

# --- catalogue and contacts ---------------------------------------------------------------

PRODUCT_FEATURES_SQL = """
SELECT PRODUCTID AS productid, substring(PRODUCTGROUPNAME, 2, 2) AS group_part,
       CAST(length(PRODUCTGROUPNAME) AS INTEGER) AS group_name_length,
       concat_ws('|', PRODUCTID, INSTOCKFLAG) AS id_stock_key, lower(PRODUCTGROUPCODE) AS group_code_lower
FROM products
WHERE PRODUCTID IS NOT NULL AND trim(PRODUCTID, ' ') = regexp_extract(PRODUCTID, '[0-9]{5}', 0)"""

PRODUCT_IDS_WITHOUT_FIVE_DIGITS_SQL = """
SELECT * FROM products WHERE PRODUCTID IS NOT NULL AND NOT regexp_matches(PRODUCTID, '[0-9]{5}')"""

PRODUCT_CATALOG_VALIDATION_SQL = """
WITH per_row AS (SELECT PRODUCTID, PRODUCTNAME, PRODUCTGROUPCODE, PRODUCTGROUPNAME, INSTOCKFLAG, FULLPRICE,
                        count(*) AS n FROM products GROUP BY ALL),
per_id AS (SELECT trim(PRODUCTID, ' ') AS productid, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
           FROM per_row GROUP BY 1)
SELECT productid, rows, distinct_rows, coalesce(regexp_full_match(productid, '[0-9]{5}'), false) AS well_formed,
       distinct_rows > 1 AS conflicting
FROM per_id
WHERE productid IS NULL OR NOT coalesce(regexp_full_match(productid, '[0-9]{5}'), false) OR distinct_rows > 1"""

_PHONE_OK = ("coalesce(regexp_full_match(regexp_replace(phone_number, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), "
             "'0[0-9]{9}'), false)")

PHONE_VALIDATION_SQL = f"SELECT contactid, phone_number, {_PHONE_OK} AS valid FROM contacts"

PHONE_VALIDATION_SQL_SQL = f"SELECT contactid, {_PHONE_OK} AS valid_phone FROM contacts"

CONTACT_PHONE_REPORT_SQL = f"""
WITH c AS (
  SELECT country, customerid, {_PHONE_OK} AS ok,
         phone_number IS NULL
           OR regexp_replace(phone_number, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') = '' AS missing
  FROM contacts)
SELECT country, count(*) AS contacts, count(*) FILTER (WHERE ok) AS valid_phones,
       count(*) FILTER (WHERE NOT ok AND NOT missing) AS invalid_phones,
       count(*) FILTER (WHERE missing) AS missing_phones, count(DISTINCT customerid) AS customers
FROM c GROUP BY country"""

REPAIR_INTEGER_COLUMNS_SQL = f"""
WITH v AS (SELECT orderlineid, numunits,
                  CASE WHEN regexp_full_match(numunits, '{_INT_TEXT}') THEN TRY_CAST(numunits AS INTEGER) END AS n
           FROM order_lines)
SELECT orderlineid, numunits, coalesce(n, 0) AS numunits_int, n IS NULL AS numunits_defaulted FROM v"""

# --- text ------------------------------------------------------------------------------------

_TOKENS = ("CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[]) "
           "ELSE string_split(rtrim(value, ' '), ' ') END")

WORD_COUNT_SQL = f"""
WITH t AS (SELECT unnest({_TOKENS}) AS word FROM text_lines)
SELECT word, count(*) AS count FROM t GROUP BY word"""

LINE_FEATURES_SQL = """
SELECT path, lower(value) AS lower_line, upper(value) AS upper_line, CAST(length(value) AS INTEGER) AS length,
       contains(value, 'banane') AS has_needle
FROM text_lines"""

TOKENS_CONTAINING_SQL = f"""
WITH t AS (SELECT path, unnest({_TOKENS}) AS token FROM text_lines)
SELECT path, token FROM t WHERE contains(token, 'banane')"""

LINE_TOKEN_FILTERS_SQL = f"""
WITH t AS (SELECT path, value, {_TOKENS} AS tokens FROM text_lines)
SELECT path, value, CAST(len(tokens) AS INTEGER) AS token_count,
       CAST(len(list_filter(tokens, lambda x: suffix(x, 's'))) AS INTEGER) AS suffix_count,
       list_transform(tokens, lambda x: upper(substring(x, 1, 1)) || substring(x, 2)) AS capitalized
FROM t"""

FIRST_TOKEN_COUNTS_SQL = f"""
WITH t AS (SELECT ({_TOKENS})[1] AS first_token FROM text_lines)
SELECT first_token, count(*) AS lines FROM t WHERE first_token IS NOT NULL GROUP BY first_token"""

TEXT_LENGTH_PROFILE_SQL = """
SELECT path, value,
       CAST(length(regexp_replace(value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS INTEGER) AS trimmed_length
FROM text_lines"""

REPEATED_LINES_SQL = """
SELECT value, count(DISTINCT path) AS files, count(*) AS occurrences
FROM text_lines GROUP BY value HAVING count(DISTINCT path) >= 2"""

TEXT_FILE_STATS_SQL = f"""
SELECT path, count(*) AS lines,
       count(*) FILTER (WHERE regexp_full_match(value, '[\\x00-\\x20]*')) AS blank_lines,
       CAST(sum(len(list_filter(regexp_split_to_array(value, '{_WS}+'), lambda x: x <> ''))) AS BIGINT) AS words,
       CAST(sum(length(value)) AS BIGINT) AS chars
FROM text_lines GROUP BY path"""

# --- reports stamped with a given time (as_of as a literal) ------------------

CITY_KPIS_BY_CITY_AT_SQL = _with("""
SELECT TIMESTAMP '{as_of}' AS computed_at, City AS city, count(*) AS message_count, count(id) AS tweet_count,
       count(*) FILTER (WHERE retweetCount > 0) AS retweeted_count
FROM msg GROUP BY City""")

CITY_KPIS_BY_MESSAGE_AT_SQL = _with("""
SELECT TIMESTAMP '{as_of}' AS computed_at, City AS city,
       count(id) OVER (PARTITION BY City) AS tweet_count,
       count(*) FILTER (WHERE retweetCount > 0) OVER (PARTITION BY City) AS retweeted_count
FROM msg""")

_ENRICHED = f"""
WITH a AS (
  SELECT *, {_AMOUNT} AS amt,
         CASE WHEN {_AMOUNT} < 15 THEN 0 WHEN {_AMOUNT} BETWEEN 15 AND 20 THEN 3 WHEN {_AMOUNT} > 20 THEN 4 END AS disc
  FROM invoice_lines)
SELECT InvoiceNo AS invoice_no, _c0 AS client_id,
       CASE WHEN regexp_full_match(StockCode, '{_INT_TEXT}') THEN TRY_CAST(StockCode AS INTEGER) END AS stock_code_int,
       50 AS constant_value, concat_ws('|', InvoiceNo, _c0) AS order_key, CAST(amt AS DOUBLE) AS total_amount,
       TIMESTAMP '{{as_of}}' AS created_at, CASE WHEN amt > 15 THEN 3 ELSE 0 END AS threshold_flag,
       disc AS discount, CAST(amt - disc AS DOUBLE) AS net_amount, Country AS country
FROM a"""

INVOICE_ENRICHMENT_AT_SQL = _ENRICHED

INVOICE_UNDISCOUNTED_AT_SQL = ("SELECT * FROM (" + _ENRICHED + ") e "
                               "WHERE discount = 0 AND country IN ('United Kingdom', 'France', 'USA')")

_LINE_CONVERTED = f"""
WITH c AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(orderlineid, ' '), '{_INT_TEXT}') THEN TRY_CAST(trim(orderlineid, ' ') AS BIGINT) END AS t_lid,
    CASE WHEN regexp_full_match(trim(orderid, ' '), '{_INT_TEXT}') THEN TRY_CAST(trim(orderid, ' ') AS BIGINT) END AS t_oid,
    nullif(trim(productid, ' '), '') AS t_pid,
    CASE WHEN regexp_full_match(trim(shipdate, ' '), '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(trim(shipdate, ' ') AS DATE) END AS t_ship,
    CASE WHEN regexp_full_match(trim(billdate, ' '), '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST(trim(billdate, ' ') AS DATE) END AS t_bill,
    CASE WHEN regexp_full_match(trim(unitprice, ' '), '{_DEC_TEXT}') THEN TRY_CAST(trim(unitprice, ' ') AS DOUBLE) END AS t_up,
    CASE WHEN regexp_full_match(trim(numunits, ' '), '{_INT_TEXT}') THEN TRY_CAST(trim(numunits, ' ') AS INTEGER) END AS t_nu,
    CASE WHEN regexp_full_match(trim(totalprice, ' '), '{_DEC_TEXT}') THEN TRY_CAST(trim(totalprice, ' ') AS DOUBLE) END AS t_tp
  FROM order_lines)"""

ORDER_LINES_TYPED_LOAD_SQL = _LINE_CONVERTED + """
SELECT t_lid AS orderlineid, t_oid AS orderid, t_pid AS productid, t_ship AS shipdate, t_bill AS billdate,
       t_up AS unitprice, t_nu AS numunits, t_tp AS totalprice
FROM c
WHERE t_lid IS NOT NULL AND t_oid IS NOT NULL AND t_pid IS NOT NULL AND t_nu IS NOT NULL AND t_tp IS NOT NULL"""

ORDER_LINES_QUARANTINE_SQL = _LINE_CONVERTED + """
SELECT orderlineid, orderid, productid, shipdate, billdate, unitprice, numunits, totalprice,
       CASE WHEN t_lid IS NULL THEN 'orderlineid' WHEN t_oid IS NULL THEN 'orderid' WHEN t_pid IS NULL THEN 'productid'
            WHEN t_nu IS NULL THEN 'numunits' ELSE 'totalprice' END AS failed_column
FROM c
WHERE t_lid IS NULL OR t_oid IS NULL OR t_pid IS NULL OR t_nu IS NULL OR t_tp IS NULL"""

CITY_DAILY_ACTIVITY_SQL = _with(f"""
SELECT City AS city, {_UTC_DAY} AS day, count(*) AS message_count, count(id) AS tweet_count,
       count(*) FILTER (WHERE retweetCount > 0) AS retweeted_count, count(DISTINCT userid) AS users
FROM msg GROUP BY ALL""")

CITY_REVENUE_SHARE_SQL = SALES_CTE + """
, per_city AS (SELECT state, city, CAST(sum(round(amount, 3)) AS DOUBLE) AS revenue FROM j GROUP BY state, city)
SELECT state, city, revenue, revenue / sum(revenue) OVER (PARTITION BY state) AS state_share FROM per_city"""

RECORD_QUALITY_BY_DAY_SQL = _with(f"""
, classified AS (
  SELECT t.topic, t."partition", t."offset", {_UTC_DAY.replace('"timestamp"', 't."timestamp"')} AS day,
         CASE WHEN t.value IS NULL THEN 'null' WHEN octet_length(t.value) = 0 THEN 'empty'
              WHEN NOT m.malformed THEN 'message' ELSE 'malformed' END AS status,
         m.City IS NULL AS no_city
  FROM tweet_records t
  LEFT JOIN (SELECT DISTINCT topic, "partition", "offset", "timestamp", value, malformed, City FROM msg_all) m
    ON t.topic = m.topic AND t."partition" = m."partition" AND t."offset" = m."offset"
   AND t."timestamp" = m."timestamp" AND t.value IS NOT DISTINCT FROM m.value
),
per_position AS (
  SELECT day, topic, "partition", "offset", count(*) AS n,
         count(*) FILTER (WHERE status = 'null') AS nulls, count(*) FILTER (WHERE status = 'empty') AS empties,
         count(*) FILTER (WHERE status = 'malformed') AS malformed, count(*) FILTER (WHERE status = 'message') AS msgs,
         count(*) FILTER (WHERE status = 'message' AND no_city) AS no_city
  FROM classified GROUP BY ALL)
SELECT day, CAST(sum(n) AS BIGINT) AS records, CAST(sum(nulls) AS BIGINT) AS null_values,
       CAST(sum(empties) AS BIGINT) AS empty_values, CAST(sum(malformed) AS BIGINT) AS malformed_values,
       CAST(sum(msgs) AS BIGINT) AS messages, CAST(sum(no_city) AS BIGINT) AS messages_without_city,
       CAST(sum(n - is_first) AS BIGINT) AS extra_copies
FROM (SELECT *, CASE WHEN day = min(day) OVER (PARTITION BY topic, "partition", "offset") THEN 1 ELSE 0 END AS is_first
      FROM per_position) GROUP BY day""")

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT InvoiceNo AS i, StockCode AS p FROM invoice_lines
           WHERE InvoiceNo IS NOT NULL AND NOT starts_with(InvoiceNo, 'C') AND StockCode IS NOT NULL),
t AS (SELECT p, count(*) AS n FROM b GROUP BY p),
pairs AS (SELECT x.p AS pa, y.p AS pb, count(*) AS n FROM b x JOIN b y ON x.i = y.i AND x.p < y.p GROUP BY ALL HAVING count(*) >= 2)
SELECT pa AS product_a, pb AS product_b, pairs.n AS invoices_together, ta.n AS invoices_a, tb.n AS invoices_b,
       pairs.n / ta.n AS confidence_ab, pairs.n / tb.n AS confidence_ba,
       pairs.n * (SELECT count(DISTINCT i) FROM b) / (ta.n * tb.n) AS lift
FROM pairs JOIN t ta ON ta.p = pa JOIN t tb ON tb.p = pb"""

CLIENT_COHORT_RETENTION_SQL = r"""
WITH p AS (SELECT DISTINCT _c0 AS c, date_trunc('month', TRY_CAST(InvoiceDate AS TIMESTAMP))::DATE AS m FROM invoice_lines
           WHERE _c0 IS NOT NULL AND InvoiceNo IS NOT NULL AND NOT starts_with(InvoiceNo, 'C')
             AND regexp_full_match(InvoiceDate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND TRY_CAST(InvoiceDate AS TIMESTAMP) IS NOT NULL),
f AS (SELECT c, min(m) AS first FROM p GROUP BY c),
s AS (SELECT first, count(*) AS size FROM f GROUP BY first)
SELECT f.first AS cohort_month, CAST(date_diff('month', f.first, p.m) AS INTEGER) AS months_later, count(*) AS clients,
       any_value(size) AS cohort_size, count(*) / any_value(size) AS retention
FROM p JOIN f USING (c) JOIN s ON s.first = f.first GROUP BY f.first, p.m"""

ORDER_RECONCILIATION_SQL = f"""
WITH l AS (
  SELECT TRY_CAST(trim(orderid, ' ') AS BIGINT) AS oid, count(*) AS n,
    sum(CASE WHEN regexp_full_match(trim(numunits, ' '), '{_INT_TEXT}') THEN TRY_CAST(trim(numunits, ' ') AS INTEGER) END) AS u,
    sum(CASE WHEN regexp_full_match(trim(totalprice, ' '), '{_DEC_TEXT}') THEN TRY_CAST(trim(totalprice, ' ') AS DECIMAL(38, 12)) END) AS t
  FROM (SELECT DISTINCT * FROM order_lines) WHERE regexp_full_match(trim(orderid, ' '), '{_INT_TEXT}') GROUP BY ALL)
SELECT orderid, numorderlines, coalesce(n, 0) AS found_lines, coalesce(numorderlines = coalesce(n, 0), false) AS lines_match,
       numunit, CAST(u AS BIGINT) AS found_units, coalesce(numunit = u, false) AS units_match, totalprice,
       CAST(t AS DOUBLE) AS found_total,
       coalesce(abs(CAST(CAST(totalprice AS VARCHAR) AS DECIMAL(38, 12)) - t) < 0.005, false) AS total_match
FROM shop_orders LEFT JOIN l ON oid = orderid"""

CUSTOMER_PROFILE_SQL = f"""
WITH o AS (SELECT customerid AS c, count(DISTINCT orderid) AS orders, sum(totalprice) AS v, max(orderdate) AS latest
           FROM shop_orders GROUP BY ALL),
i AS (SELECT TRY_CAST(trim(_c0, ' ') AS BIGINT) AS c, count(DISTINCT InvoiceNo) FILTER (NOT starts_with(InvoiceNo, 'C')) AS invoices,
        sum(CASE WHEN regexp_full_match(trim(Quantity, ' '), '{_DEC_TEXT}') AND regexp_full_match(trim(UnitPrice, ' '), '{_DEC_TEXT}')
            THEN round(CAST(trim(Quantity, ' ') AS DECIMAL(18, 6)) * CAST(trim(UnitPrice, ' ') AS DECIMAL(18, 6)), 2) END) AS spend
      FROM invoice_lines WHERE regexp_full_match(trim(_c0, ' '), '{_INT_TEXT}') AND TRY_CAST(trim(_c0, ' ') AS BIGINT) IS NOT NULL
      GROUP BY ALL),
t AS (SELECT *, regexp_replace(phone_number, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS tel FROM contacts),
p AS (SELECT customerid AS c, arg_max(tel, row(updated_at, contactid)) AS phone FROM t
      WHERE regexp_full_match(tel, '0[0-9]{{9}}') GROUP BY ALL),
every AS (SELECT c FROM o UNION SELECT c FROM i UNION SELECT customerid FROM contacts)
SELECT c AS customerid, coalesce(orders, 0) AS orders, v AS order_value, latest AS last_order_at, coalesce(invoices, 0) AS invoices,
       CAST(spend AS DOUBLE) AS invoice_spend, phone AS phone_number
FROM every LEFT JOIN o USING (c) LEFT JOIN i USING (c) LEFT JOIN p USING (c) WHERE c IS NOT NULL"""
