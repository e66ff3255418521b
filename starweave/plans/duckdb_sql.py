"""DuckDB statements that state what the named jobs return, used to test them.

Each constant is one SELECT over the source tables registered as views under
their own names (``product_extract``, ``state_extract``, ``region_extract``,
``order_lines``).  They are written from the rules of each job in plain SQL,
independently of the DataFrame code, and the tests compare both results.
Jobs whose output is deliberately left open (any ten fact rows, keys that
depend on stream arrival) have no statement.
"""

from starweave.sources.extracts import SOURCE_SCHEMAS

# MD5 of the UTF-16LE bytes of a text: every code point becomes two bytes
# (low byte first), or a surrogate pair of two-byte units above U+FFFF.
_UTF16_MD5 = (
    "md5(from_hex(array_to_string(list_transform(string_split({s}, ''), lambda c: "
    "CASE WHEN unicode(c) < 65536 "
    "THEN lpad(to_hex(unicode(c) & 255), 2, '0') || lpad(to_hex(unicode(c) >> 8), 2, '0') "
    "ELSE lpad(to_hex((55296 + ((unicode(c) - 65536) >> 10)) & 255), 2, '0') "
    "|| lpad(to_hex((55296 + ((unicode(c) - 65536) >> 10)) >> 8), 2, '0') "
    "|| lpad(to_hex((56320 + ((unicode(c) - 65536) & 1023)) & 255), 2, '0') "
    "|| lpad(to_hex((56320 + ((unicode(c) - 65536) & 1023)) >> 8), 2, '0') END), '')))"
)


def _digest(text: str) -> str:
    return _UTF16_MD5.format(s=f"({text})")


_PRODUCT_DIGEST = _digest(
    "'|' || coalesce(product_sku, '') || '|' || coalesce(product_name, '') || '|' || coalesce(product_category, '')"
    " || '|' || coalesce(item_group, '') || '|' || coalesce(kit_type, '') || '|' || coalesce(CAST(channels AS VARCHAR), '')"
    " || '|' || coalesce(demographic, '') || '|' || coalesce(CAST(retail_price AS VARCHAR), '')"
)
_STATE_DIGEST = _digest(
    "'|' || coalesce(state_code, '') || '|' || coalesce(state_name, '') || '|' || coalesce(time_zone, '')"
    " || '|' || coalesce(CAST(region_id AS VARCHAR), '') || '|' || coalesce(region_name, '')"
)
_FLAGS_DIGEST = _digest(
    "'|' || coalesce(promotion_code, '<NULL>') || '|' || CAST(CAST(has_discount AS INTEGER) AS VARCHAR)"
    " || '|' || CAST(CAST(is_promo AS INTEGER) AS VARCHAR)"
)
_OPEN_END = "TIMESTAMP '9999-12-31 00:00:00'"
_PRODUCT_ATTRS = "product_sku, product_name, product_category, item_group, kit_type, channels, demographic, retail_price"
_STATE_ATTRS = "state_code, state_name, time_zone, region_id, region_name"
_PRODUCT_DIM_COLS = f"product_key, product_id_nk, {_PRODUCT_ATTRS}, start_date, end_date, is_current, hash_diff"
_STATE_DIM_COLS = f"state_key, state_id_nk, {_STATE_ATTRS}, start_date, end_date, is_current, hash_diff"
_FACT_COLS = (
    "order_number, order_date_key, ship_date_key, product_key, state_key, flags_key, "
    "quantity, unit_price, discount_amount, gross_amount, net_amount"
)


def _product_snapshots(name: str, where: str = "TRUE") -> str:
    """CTEs ending in ``name``: valid product rows of every extract with their digest."""
    return f"""
{name}_rows AS (SELECT DISTINCT * FROM product_extract WHERE product_id IS NOT NULL AND {where}),
{name}_ok AS (SELECT extracted_at, product_id FROM {name}_rows GROUP BY extracted_at, product_id HAVING count(*) = 1),
{name} AS (
  SELECT r.extracted_at, r.product_id AS product_id_nk, {', '.join('r.' + a.strip() for a in _PRODUCT_ATTRS.split(','))},
         {_PRODUCT_DIGEST.replace('product_sku', 'r.product_sku').replace('product_name', 'r.product_name')
          .replace('product_category', 'r.product_category').replace('item_group', 'r.item_group')
          .replace('kit_type', 'r.kit_type').replace('channels', 'r.channels').replace('demographic', 'r.demographic')
          .replace('retail_price', 'r.retail_price')} AS hash_diff
  FROM {name}_rows r JOIN {name}_ok k ON r.extracted_at = k.extracted_at AND r.product_id = k.product_id)"""


def _state_snapshots(name: str, where: str = "TRUE") -> str:
    """CTEs ending in ``name``: states of every extract joined to their region, with digest."""
    return f"""
{name}_s AS (SELECT DISTINCT * FROM state_extract WHERE state_id IS NOT NULL AND {where}),
{name}_sk AS (SELECT extracted_at, state_id FROM {name}_s GROUP BY extracted_at, state_id HAVING count(*) = 1),
{name}_r AS (SELECT DISTINCT * FROM region_extract WHERE region_id IS NOT NULL AND {where}),
{name}_rk AS (SELECT extracted_at, region_id FROM {name}_r GROUP BY extracted_at, region_id HAVING count(*) = 1),
{name}_j AS (
  SELECT s.extracted_at, s.state_id AS state_id_nk, s.state_code, s.state_name, s.time_zone, s.region_id, r.region_name
  FROM {name}_s s
  JOIN {name}_sk sk ON s.extracted_at = sk.extracted_at AND s.state_id = sk.state_id
  JOIN {name}_r r ON s.extracted_at = r.extracted_at AND s.region_id = r.region_id
  JOIN {name}_rk rk ON r.extracted_at = rk.extracted_at AND r.region_id = rk.region_id),
{name} AS (SELECT *, {_STATE_DIGEST} AS hash_diff FROM {name}_j)"""


def _history(name: str, snapshots: str, nk: str, key: str, attrs: str) -> str:
    """CTE ``name``: the type-2 dimension after loading ``snapshots`` in extract order."""
    return f"""
{name}_m AS (
  SELECT *, row_number() OVER (PARTITION BY {nk} ORDER BY extracted_at) AS rn,
         lag(hash_diff) OVER (PARTITION BY {nk} ORDER BY extracted_at) AS prev_hash
  FROM {snapshots}),
{name}_v AS (SELECT * FROM {name}_m WHERE rn = 1 OR prev_hash IS DISTINCT FROM hash_diff),
{name} AS (
  SELECT row_number() OVER (ORDER BY extracted_at, {nk}) AS {key}, {nk}, {attrs},
         extracted_at AS start_date,
         coalesce(lead(extracted_at) OVER (PARTITION BY {nk} ORDER BY extracted_at), {_OPEN_END}) AS end_date,
         lead(extracted_at) OVER (PARTITION BY {nk} ORDER BY extracted_at) IS NULL AS is_current,
         hash_diff
  FROM {name}_v)"""


def _first_load(name: str, snapshots: str, nk: str, key: str, attrs: str, as_of: str) -> str:
    """CTE ``name``: one load of the latest snapshot into an empty dimension."""
    return f"""
{name} AS (
  SELECT row_number() OVER (ORDER BY {nk}) AS {key}, {nk}, {attrs},
         ({as_of}) AS start_date, {_OPEN_END} AS end_date, TRUE AS is_current, hash_diff
  FROM {snapshots} WHERE extracted_at = (SELECT max(extracted_at) FROM {snapshots}))"""


_LATEST_PRODUCT = "SELECT max(extracted_at) FROM product_extract"
_LATEST_STATE = "SELECT max(extracted_at) FROM state_extract"

_FLAG_LINES = """
fl AS (SELECT *, lower(rtrim(promotion_code, ' ')) AS code_key,
              coalesce(discount_amount > 0, FALSE) AS has_discount,
              promotion_code IS NOT NULL AS is_promo
       FROM order_lines)"""

_COMBOS = f"""{_FLAG_LINES},
combos AS (SELECT min(promotion_code) AS promotion_code, has_discount, is_promo, code_key
           FROM fl GROUP BY code_key, has_discount, is_promo)"""

_FLAGS_JUNK = f"""{_COMBOS},
flags_dim AS (
  SELECT row_number() OVER (ORDER BY code_key ASC NULLS FIRST, has_discount, is_promo) AS flags_key,
         promotion_code, has_discount, is_promo, ({_LATEST_PRODUCT}) AS start_date, {_OPEN_END} AS end_date,
         TRUE AS is_current, {_FLAGS_DIGEST} AS hash_diff, code_key
  FROM combos)"""

_FIRST_DIMS = f"""WITH {_product_snapshots('ps')},
{_first_load('pdim', 'ps', 'product_id_nk', 'product_key', _PRODUCT_ATTRS, _LATEST_PRODUCT)},
{_state_snapshots('ss')},
{_first_load('sdim', 'ss', 'state_id_nk', 'state_key', _STATE_ATTRS, _LATEST_PRODUCT)},
{_FLAGS_JUNK}"""

_HISTORY_DIMS = f"""WITH {_product_snapshots('ps')},
{_history('pdim', 'ps', 'product_id_nk', 'product_key', _PRODUCT_ATTRS)},
{_state_snapshots('ss')},
{_history('sdim', 'ss', 'state_id_nk', 'state_key', _STATE_ATTRS)},
{_FLAGS_JUNK}"""


def _fact(dims: str, calendar_check: bool) -> str:
    return f"""{dims}
{_fact_select(calendar_check)}"""


def _fact_select(
    calendar_check: bool, lines="fl", products="pdim", states="sdim", flags="flags_dim", holds="{0}.is_current"
) -> str:
    """The fact of ``lines``; ``holds`` says which version ``{0}`` of a product or state a line takes."""
    date_filter = (
        "WHERE fl.order_date BETWEEN DATE '2018-01-01' AND DATE '2022-12-31'" if calendar_check else ""
    )
    return f"""SELECT fl.order_number,
       CAST(year(fl.order_date) * 10000 + month(fl.order_date) * 100 + day(fl.order_date) AS INTEGER) AS order_date_key,
       CAST(year(fl.ship_date) * 10000 + month(fl.ship_date) * 100 + day(fl.ship_date) AS INTEGER) AS ship_date_key,
       p.product_key, s.state_key, f.flags_key, fl.quantity, fl.unit_price, fl.discount_amount,
       CAST(fl.quantity * fl.unit_price AS DECIMAL(18,2)) AS gross_amount,
       CAST(fl.quantity * fl.unit_price - fl.discount_amount AS DECIMAL(18,2)) AS net_amount
FROM {lines} fl
JOIN {products} p ON {holds.format('p')} AND p.product_id_nk = fl.product_id
JOIN {states} s ON {holds.format('s')} AND s.state_id_nk = fl.customer_state_id
JOIN {flags} f ON f.code_key IS NOT DISTINCT FROM fl.code_key AND f.has_discount = fl.has_discount
                 AND f.is_promo = fl.is_promo
{date_filter}"""


CALENDAR_SQL = """
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, monthname(d) AS month_name, dayname(d) AS day_name,
       CAST((dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) // 7 + 1 AS INTEGER) AS week_of_year,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT CAST(ts AS DATE) AS d
      FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2022-12-31', INTERVAL 1 DAY) AS t(ts))"""

PRODUCT_ROW_HASH_SQL = f"""
SELECT extracted_at, product_id, {_PRODUCT_DIGEST} AS hash_diff FROM product_extract WHERE product_id IS NOT NULL"""

PRODUCT_SNAPSHOT_SQL = f"""WITH {_product_snapshots('ps')}
SELECT product_id_nk, {_PRODUCT_ATTRS}, hash_diff FROM ps WHERE extracted_at = ({_LATEST_PRODUCT})"""

PRODUCT_REJECTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM product_extract WHERE product_id IS NOT NULL),
     c AS (SELECT extracted_at, product_id FROM d GROUP BY extracted_at, product_id HAVING count(*) > 1)
SELECT *, 'null_key' AS reason FROM product_extract WHERE product_id IS NULL
UNION ALL
SELECT p.*, 'conflict' AS reason FROM product_extract p
JOIN c ON p.extracted_at = c.extracted_at AND p.product_id = c.product_id"""

PRODUCT_FIRST_LOAD_SQL = f"""WITH {_product_snapshots('ps')},
{_first_load('pdim', 'ps', 'product_id_nk', 'product_key', _PRODUCT_ATTRS, _LATEST_PRODUCT)}
SELECT {_PRODUCT_DIM_COLS} FROM pdim"""

PRODUCT_HISTORY_SQL = f"""WITH {_product_snapshots('ps')},
{_history('pdim', 'ps', 'product_id_nk', 'product_key', _PRODUCT_ATTRS)}
SELECT {_PRODUCT_DIM_COLS} FROM pdim"""

# Loading the middle extract last: the full history, with the keys of the history without that extract.
PRODUCT_LATE_EXTRACT_SQL = f"""WITH
late AS (SELECT extracted_at AS missed FROM (SELECT DISTINCT extracted_at FROM product_extract) ORDER BY extracted_at
         OFFSET (SELECT count(DISTINCT extracted_at) // 2 FROM product_extract) LIMIT 1),
{_product_snapshots('ps')},
{_history('pdim', 'ps', 'product_id_nk', 'product_key', _PRODUCT_ATTRS)},
{_product_snapshots('os', 'extracted_at <> (SELECT missed FROM late)')},
{_history('old', 'os', 'product_id_nk', 'product_key', _PRODUCT_ATTRS)},
kept AS (SELECT o.product_key, o.product_id_nk, coalesce(d.start_date, (SELECT missed FROM late)) AS start_date
         FROM old o LEFT JOIN pdim d ON d.product_id_nk = o.product_id_nk AND d.start_date = o.start_date)
SELECT coalesce(k.product_key, (SELECT max(product_key) FROM old)
                + row_number() OVER (PARTITION BY k.product_key IS NULL ORDER BY d.product_id_nk, d.start_date)) AS product_key,
       d.* EXCLUDE (product_key)
FROM pdim d LEFT JOIN kept k ON k.product_id_nk = d.product_id_nk AND k.start_date = d.start_date"""

PRODUCT_CURRENT_SQL = f"""WITH {_product_snapshots('ps')},
{_history('pdim', 'ps', 'product_id_nk', 'product_key', _PRODUCT_ATTRS)}
SELECT product_key, product_id_nk, {_PRODUCT_ATTRS}, start_date, hash_diff FROM pdim WHERE is_current"""

PRODUCT_AS_OF_SQL = f"""WITH {_product_snapshots('ps')},
{_history('pdim', 'ps', 'product_id_nk', 'product_key', _PRODUCT_ATTRS)}
SELECT {_PRODUCT_DIM_COLS} FROM pdim
WHERE start_date <= TIMESTAMP '2019-07-15 00:00:00' AND TIMESTAMP '2019-07-15 00:00:00' < end_date"""

_PRODUCT_BEFORE_LATEST = f"""WITH {_product_snapshots('ps', f'extracted_at < ({_LATEST_PRODUCT})')},
{_history('old', 'ps', 'product_id_nk', 'product_key', _PRODUCT_ATTRS)},
{_product_snapshots('ls', f'extracted_at = ({_LATEST_PRODUCT})')}"""

PRODUCT_EXPIRE_SQL = f"""{_PRODUCT_BEFORE_LATEST}
SELECT o.product_key, o.product_id_nk, {', '.join('o.' + a.strip() for a in _PRODUCT_ATTRS.split(','))}, o.start_date,
       CASE WHEN o.is_current AND l.hash_diff IS NOT NULL AND o.hash_diff <> l.hash_diff
            THEN l.extracted_at ELSE o.end_date END AS end_date,
       CASE WHEN o.is_current AND l.hash_diff IS NOT NULL AND o.hash_diff <> l.hash_diff
            THEN FALSE ELSE o.is_current END AS is_current,
       o.hash_diff
FROM old o LEFT JOIN ls l ON o.product_id_nk = l.product_id_nk"""

PRODUCT_NEW_VERSIONS_SQL = f"""{_PRODUCT_BEFORE_LATEST}
SELECT (SELECT coalesce(max(product_key), 0) FROM old) + row_number() OVER (ORDER BY l.product_id_nk) AS product_key,
       l.product_id_nk, {', '.join('l.' + a.strip() for a in _PRODUCT_ATTRS.split(','))},
       l.extracted_at AS start_date, {_OPEN_END} AS end_date, TRUE AS is_current, l.hash_diff
FROM ls l LEFT JOIN old o ON o.is_current AND o.product_id_nk = l.product_id_nk
WHERE o.product_id_nk IS NULL OR o.hash_diff <> l.hash_diff"""

PRODUCT_LOAD_SUMMARY_SQL = f"""WITH {_product_snapshots('ps')},
m AS (SELECT extracted_at, product_id_nk,
             row_number() OVER (PARTITION BY product_id_nk ORDER BY extracted_at) = 1 AS is_new,
             lag(hash_diff) OVER (PARTITION BY product_id_nk ORDER BY extracted_at) AS prev_hash, hash_diff FROM ps),
per AS (SELECT extracted_at, count(*) AS snapshot_keys, count(*) FILTER (WHERE is_new) AS new_keys,
               count(*) FILTER (WHERE NOT is_new AND prev_hash <> hash_diff) AS changed_keys,
               count(*) FILTER (WHERE NOT is_new AND prev_hash = hash_diff) AS unchanged_keys
        FROM m GROUP BY extracted_at),
loads AS (SELECT DISTINCT extracted_at FROM product_extract),
d AS (SELECT DISTINCT * FROM product_extract WHERE product_id IS NOT NULL),
rej AS (SELECT extracted_at, count(*) AS rejected_keys FROM
          (SELECT extracted_at, product_id FROM d GROUP BY extracted_at, product_id HAVING count(*) > 1)
        GROUP BY extracted_at),
nul AS (SELECT extracted_at, count(*) AS null_key_rows FROM product_extract WHERE product_id IS NULL GROUP BY extracted_at),
j AS (SELECT l.extracted_at, coalesce(snapshot_keys, 0) AS snapshot_keys, coalesce(new_keys, 0) AS new_keys,
             coalesce(changed_keys, 0) AS changed_keys, coalesce(unchanged_keys, 0) AS unchanged_keys,
             coalesce(rejected_keys, 0) AS rejected_keys, coalesce(null_key_rows, 0) AS null_key_rows
      FROM loads l LEFT JOIN per USING (extracted_at) LEFT JOIN rej USING (extracted_at) LEFT JOIN nul USING (extracted_at))
SELECT extracted_at, CAST(snapshot_keys AS BIGINT) AS snapshot_keys, CAST(new_keys AS BIGINT) AS new_keys,
       CAST(changed_keys AS BIGINT) AS changed_keys, CAST(unchanged_keys AS BIGINT) AS unchanged_keys,
       CAST(coalesce(sum(new_keys) OVER (ORDER BY extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            - changed_keys - unchanged_keys AS BIGINT) AS absent_keys,
       CAST(rejected_keys AS BIGINT) AS rejected_keys, CAST(null_key_rows AS BIGINT) AS null_key_rows
FROM j"""

DELETED_PRODUCT_MEMBERS_SQL = f"""WITH {_product_snapshots('ps')},
{_history('pdim', 'ps', 'product_id_nk', 'product_key', _PRODUCT_ATTRS)}
SELECT product_key, product_id_nk, start_date FROM pdim
WHERE is_current AND product_id_nk NOT IN (
  SELECT product_id FROM product_extract
  WHERE extracted_at = ({_LATEST_PRODUCT}) AND product_id IS NOT NULL)"""

VERSION_CONTIGUITY_SQL = f"""WITH {_product_snapshots('ps')},
{_history('pdim', 'ps', 'product_id_nk', 'product_key', _PRODUCT_ATTRS)}
SELECT DISTINCT product_key, product_id_nk, start_date, end_date, is_current FROM pdim d
WHERE (NOT is_current AND NOT EXISTS (SELECT 1 FROM pdim n WHERE n.product_id_nk = d.product_id_nk
                                      AND n.start_date = d.end_date))
   OR (is_current AND end_date <> {_OPEN_END})
   OR NOT (end_date > start_date)"""

RERUN_NO_CHANGE_SQL = f"""WITH {_product_snapshots('ps')},
{_history('pdim', 'ps', 'product_id_nk', 'product_key', _PRODUCT_ATTRS)},
{_product_snapshots('ls', f'extracted_at = ({_LATEST_PRODUCT})')},
rerun AS (SELECT max(extracted_at) + INTERVAL 1 DAY AS as_of FROM ls),
after AS (
  SELECT o.product_key, o.product_id_nk, {', '.join('o.' + a.strip() for a in _PRODUCT_ATTRS.split(','))}, o.start_date,
         CASE WHEN o.is_current AND l.hash_diff IS NOT NULL AND o.hash_diff <> l.hash_diff
              THEN (SELECT as_of FROM rerun) ELSE o.end_date END AS end_date,
         CASE WHEN o.is_current AND l.hash_diff IS NOT NULL AND o.hash_diff <> l.hash_diff
              THEN FALSE ELSE o.is_current END AS is_current,
         o.hash_diff
  FROM pdim o LEFT JOIN ls l ON o.product_id_nk = l.product_id_nk
  UNION ALL
  SELECT (SELECT coalesce(max(product_key), 0) FROM pdim) + row_number() OVER (ORDER BY l.product_id_nk),
         l.product_id_nk, {', '.join('l.' + a.strip() for a in _PRODUCT_ATTRS.split(','))},
         (SELECT as_of FROM rerun), {_OPEN_END}, TRUE, l.hash_diff
  FROM ls l LEFT JOIN pdim o ON o.is_current AND o.product_id_nk = l.product_id_nk
  WHERE o.product_id_nk IS NULL OR o.hash_diff <> l.hash_diff),
before AS (SELECT {_PRODUCT_DIM_COLS} FROM pdim)
SELECT *, 'before' AS side FROM (SELECT * FROM before EXCEPT ALL SELECT * FROM after)
UNION ALL
SELECT *, 'after' AS side FROM (SELECT * FROM after EXCEPT ALL SELECT * FROM before)"""

STATE_CURRENT_SQL = f"""WITH {_state_snapshots('ss')},
{_history('sdim', 'ss', 'state_id_nk', 'state_key', _STATE_ATTRS)}
SELECT state_key, state_id_nk, {_STATE_ATTRS}, start_date, hash_diff FROM sdim WHERE is_current"""

STATE_ROW_HASH_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM region_extract WHERE region_id IS NOT NULL),
     rk AS (SELECT extracted_at, region_id FROM r GROUP BY extracted_at, region_id HAVING count(*) = 1),
     j AS (SELECT s.extracted_at, s.state_id, s.state_code, s.state_name, s.time_zone, s.region_id, r.region_name
           FROM state_extract s JOIN r ON s.extracted_at = r.extracted_at AND s.region_id = r.region_id
           JOIN rk ON r.extracted_at = rk.extracted_at AND r.region_id = rk.region_id)
SELECT extracted_at, state_id, {_STATE_DIGEST} AS hash_diff FROM j"""

STATE_SNAPSHOT_SQL = f"""WITH {_state_snapshots('ss')}
SELECT state_id_nk, {_STATE_ATTRS}, hash_diff FROM ss WHERE extracted_at = ({_LATEST_STATE})"""

STATE_FIRST_LOAD_SQL = f"""WITH {_state_snapshots('ss')},
{_first_load('sdim', 'ss', 'state_id_nk', 'state_key', _STATE_ATTRS, _LATEST_PRODUCT)}
SELECT {_STATE_DIM_COLS} FROM sdim"""

STATE_HISTORY_SQL = f"""WITH {_state_snapshots('ss')},
{_history('sdim', 'ss', 'state_id_nk', 'state_key', _STATE_ATTRS)}
SELECT {_STATE_DIM_COLS} FROM sdim"""

_STATE_BEFORE_LATEST = f"""WITH {_state_snapshots('ss', f'extracted_at < ({_LATEST_STATE})')},
{_history('old', 'ss', 'state_id_nk', 'state_key', _STATE_ATTRS)},
{_state_snapshots('ls', f'extracted_at = ({_LATEST_STATE})')}"""

STATE_EXPIRE_SQL = f"""{_STATE_BEFORE_LATEST}
SELECT o.state_key, o.state_id_nk, {', '.join('o.' + a.strip() for a in _STATE_ATTRS.split(','))}, o.start_date,
       CASE WHEN o.is_current AND l.hash_diff IS NOT NULL AND o.hash_diff <> l.hash_diff
            THEN l.extracted_at ELSE o.end_date END AS end_date,
       CASE WHEN o.is_current AND l.hash_diff IS NOT NULL AND o.hash_diff <> l.hash_diff
            THEN FALSE ELSE o.is_current END AS is_current,
       o.hash_diff
FROM old o LEFT JOIN ls l ON o.state_id_nk = l.state_id_nk"""

STATE_NEW_VERSIONS_SQL = f"""{_STATE_BEFORE_LATEST}
SELECT (SELECT coalesce(max(state_key), 0) FROM old) + row_number() OVER (ORDER BY l.state_id_nk) AS state_key,
       l.state_id_nk, {', '.join('l.' + a.strip() for a in _STATE_ATTRS.split(','))},
       l.extracted_at AS start_date, {_OPEN_END} AS end_date, TRUE AS is_current, l.hash_diff
FROM ls l LEFT JOIN old o ON o.is_current AND o.state_id_nk = l.state_id_nk
WHERE o.state_id_nk IS NULL OR o.hash_diff <> l.hash_diff"""

STATE_LOAD_SUMMARY_SQL = f"""WITH {_state_snapshots('ss')},
m AS (SELECT extracted_at, state_id_nk,
             row_number() OVER (PARTITION BY state_id_nk ORDER BY extracted_at) = 1 AS is_new,
             lag(hash_diff) OVER (PARTITION BY state_id_nk ORDER BY extracted_at) AS prev_hash, hash_diff FROM ss),
per AS (SELECT extracted_at, count(*) AS snapshot_keys, count(*) FILTER (WHERE is_new) AS new_keys,
               count(*) FILTER (WHERE NOT is_new AND prev_hash <> hash_diff) AS changed_keys,
               count(*) FILTER (WHERE NOT is_new AND prev_hash = hash_diff) AS unchanged_keys
        FROM m GROUP BY extracted_at),
loads AS (SELECT DISTINCT extracted_at FROM state_extract),
j AS (SELECT l.extracted_at, coalesce(snapshot_keys, 0) AS snapshot_keys, coalesce(new_keys, 0) AS new_keys,
             coalesce(changed_keys, 0) AS changed_keys, coalesce(unchanged_keys, 0) AS unchanged_keys
      FROM loads l LEFT JOIN per USING (extracted_at))
SELECT extracted_at, CAST(snapshot_keys AS BIGINT) AS snapshot_keys, CAST(new_keys AS BIGINT) AS new_keys,
       CAST(changed_keys AS BIGINT) AS changed_keys, CAST(unchanged_keys AS BIGINT) AS unchanged_keys,
       CAST(coalesce(sum(new_keys) OVER (ORDER BY extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            - changed_keys - unchanged_keys AS BIGINT) AS absent_keys
FROM j"""

ONE_CURRENT_PER_KEY_SQL = f"""{_HISTORY_DIMS}
SELECT 'dim_product' AS dim, CAST(product_id_nk AS BIGINT) AS natural_key, count(*) AS current_rows
FROM pdim WHERE is_current GROUP BY product_id_nk HAVING count(*) > 1
UNION ALL
SELECT 'dim_state', CAST(state_id_nk AS BIGINT), count(*) FROM sdim WHERE is_current
GROUP BY state_id_nk HAVING count(*) > 1"""

SURROGATE_KEY_UNIQUE_SQL = f"""{_HISTORY_DIMS}
SELECT 'dim_product' AS dim, CAST(product_key AS BIGINT) AS surrogate_key, count(*) AS occurrences
FROM pdim GROUP BY product_key HAVING count(*) > 1
UNION ALL SELECT 'dim_state', state_key, count(*) FROM sdim GROUP BY state_key HAVING count(*) > 1
UNION ALL SELECT 'dim_sales_flags', flags_key, count(*) FROM flags_dim GROUP BY flags_key HAVING count(*) > 1"""

FLAG_COMBINATIONS_SQL = f"""WITH {_COMBOS}
SELECT promotion_code, has_discount, is_promo FROM combos"""

FLAGS_ROW_HASH_SQL = f"""WITH {_COMBOS}
SELECT promotion_code, has_discount, is_promo, {_FLAGS_DIGEST} AS hash_diff FROM combos"""

FLAGS_JUNK_SQL = f"""WITH {_FLAGS_JUNK}
SELECT flags_key, promotion_code, has_discount, is_promo, start_date, end_date, is_current, hash_diff FROM flags_dim"""

FLAGS_BY_MONTH_SQL = f"""WITH {_FLAG_LINES},
per AS (SELECT date_trunc('month', loaded_at) AS month, code_key, has_discount, is_promo,
               min(promotion_code) AS promotion_code
        FROM fl GROUP BY date_trunc('month', loaded_at), code_key, has_discount, is_promo),
firsts AS (SELECT *, row_number() OVER (PARTITION BY code_key, has_discount, is_promo ORDER BY month) AS rn FROM per)
SELECT row_number() OVER (ORDER BY month, code_key ASC NULLS FIRST, has_discount, is_promo) AS flags_key,
       promotion_code, has_discount, is_promo, CAST(month + INTERVAL 1 MONTH AS TIMESTAMP) AS start_date,
       {_OPEN_END} AS end_date, TRUE AS is_current, {_FLAGS_DIGEST} AS hash_diff
FROM firsts WHERE rn = 1"""

SPELLING_VARIANTS_SQL = """
SELECT promotion_code, min(promotion_code) OVER (PARTITION BY lower(rtrim(promotion_code, ' '))) AS stored_spelling,
       line_count
FROM (SELECT promotion_code, count(*) AS line_count FROM order_lines
      WHERE promotion_code IS NOT NULL GROUP BY promotion_code)"""

FACT_DATE_KEYS_SQL = """
SELECT order_number, order_date, ship_date,
       CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER) AS order_date_key,
       CAST(year(ship_date) * 10000 + month(ship_date) * 100 + day(ship_date) AS INTEGER) AS ship_date_key
FROM order_lines"""

FACT_AMOUNTS_SQL = """
SELECT order_number, quantity, unit_price, discount_amount,
       CAST(quantity * unit_price AS DECIMAL(18,2)) AS gross_amount,
       CAST(quantity * unit_price - discount_amount AS DECIMAL(18,2)) AS net_amount
FROM order_lines"""

_LINE_COLS = (
    "fl.order_number, fl.order_date, fl.ship_date, fl.product_id, fl.customer_state_id, fl.quantity, "
    "fl.unit_price, fl.discount_amount, fl.promotion_code, fl.loaded_at"
)

LOOKUP_PRODUCT_SQL = f"""{_FIRST_DIMS}
SELECT {_LINE_COLS}, p.product_key FROM fl JOIN pdim p ON p.is_current AND p.product_id_nk = fl.product_id"""

LOOKUP_STATE_SQL = f"""{_FIRST_DIMS}
SELECT {_LINE_COLS}, s.state_key FROM fl JOIN sdim s ON s.is_current AND s.state_id_nk = fl.customer_state_id"""

LOOKUP_FLAGS_SQL = f"""{_FIRST_DIMS}
SELECT {_LINE_COLS}, f.flags_key FROM fl
JOIN flags_dim f ON f.code_key IS NOT DISTINCT FROM fl.code_key AND f.has_discount = fl.has_discount
                 AND f.is_promo = fl.is_promo"""

FACT_CALENDAR_CHECKED_SQL = _fact(_FIRST_DIMS, True)
FACT_UNCHECKED_SQL = _fact(_FIRST_DIMS, False)
FACT_AFTER_QUARTERLY_LOADS_SQL = _fact(_HISTORY_DIMS, True)



def _days_held(name: str, dim: str, nk: str) -> str:
    """CTE ``name``: versions of ``dim`` with the order days ``from_day <= day < to_day`` they hold."""
    order = f"OVER (PARTITION BY {nk} ORDER BY start_date)"
    return f"""
{name} AS (SELECT *, CASE WHEN row_number() {order} > 1 THEN CAST(start_date AS DATE) ELSE DATE '0001-01-01' END AS from_day,
           coalesce(lead(CAST(start_date AS DATE)) {order}, DATE '9999-12-31') AS to_day FROM {dim})"""


FACT_POINT_IN_TIME_SQL = f"""{_HISTORY_DIMS},
{_days_held('pdays', 'pdim', 'product_id_nk')},
{_days_held('sdays', 'sdim', 'state_id_nk')}
{_fact_select(True, products='pdays', states='sdays', holds='fl.order_date >= {0}.from_day AND fl.order_date < {0}.to_day')}"""

_INCREMENTAL_LOADS = f"""{_HISTORY_DIMS},
loads AS (SELECT extracted_at AS load FROM product_extract UNION SELECT extracted_at FROM state_extract
          UNION SELECT TIMESTAMP '9000-01-01'),
arrived AS (SELECT fl.*, loads.load FROM fl ASOF JOIN loads ON fl.loaded_at <= loads.load),
arrived_flags AS (
  SELECT code_key, has_discount, is_promo,
         row_number() OVER (ORDER BY min(load), code_key ASC NULLS FIRST, has_discount, is_promo) AS flags_key
  FROM arrived GROUP BY code_key, has_discount, is_promo),
loaded AS (
  SELECT a.* REPLACE (greatest(a.load, p.first, s.first) AS load) FROM arrived a
  JOIN (SELECT product_id_nk, min(start_date) AS first FROM pdim GROUP BY ALL) p ON p.product_id_nk = a.product_id
  JOIN (SELECT state_id_nk, min(start_date) AS first FROM sdim GROUP BY ALL) s ON s.state_id_nk = a.customer_state_id)"""

FACT_AFTER_INCREMENTAL_LOADS_SQL = f"""{_INCREMENTAL_LOADS}
{_fact_select(True, lines='loaded', flags='arrived_flags', holds='{0}.start_date <= fl.load AND fl.load < {0}.end_date')}"""

RELEASE_SIZES_SQL = f"""{_INCREMENTAL_LOADS},
releases AS (SELECT CAST(row_number() OVER (ORDER BY load) AS INTEGER) AS release_number, load,
                    CASE WHEN load < TIMESTAMP '9000-01-01' THEN load END AS as_of
             FROM loads WHERE load < TIMESTAMP '9000-01-01' OR load IN (SELECT load FROM arrived)),
present AS (
  SELECT 'dim_date' AS table_name, TIMESTAMP '0001-01-01' AS since FROM ({CALENDAR_SQL})
  UNION ALL SELECT 'dim_product', start_date FROM pdim
  UNION ALL SELECT 'dim_state', start_date FROM sdim
  UNION ALL SELECT 'dim_sales_flags', min(load) FROM arrived GROUP BY code_key, has_discount, is_promo
  UNION ALL SELECT 'fact_sales', load FROM loaded WHERE order_date BETWEEN DATE '2018-01-01' AND DATE '2022-12-31')
SELECT release_number, table_name, as_of, count(since) FILTER (WHERE since <= load) AS row_count
FROM releases CROSS JOIN present GROUP BY release_number, table_name, as_of"""

SALES_BY_MONTH_SQL = f"""{_FIRST_DIMS},
fact AS ({_fact_select(True)})
SELECT order_date_key // 10000 AS year, order_date_key // 100 % 100 AS month, product_category,
       CAST(sum(gross_amount) AS DECIMAL(38,2)) AS gross_total, CAST(sum(net_amount) AS DECIMAL(38,2)) AS net_total
FROM fact JOIN pdim USING (product_key) GROUP BY ALL"""

SALES_CUBE_SQL = f"""{_FIRST_DIMS},
fact AS ({_fact_select(True)}),
rows AS (SELECT fact.*, CAST(order_date_key // 10000 AS INTEGER) AS year, region_name, product_category, is_promo
         FROM fact JOIN pdim USING (product_key) JOIN sdim USING (state_key) JOIN flags_dim USING (flags_key))
SELECT grouping(year) = 0 AS by_year, grouping(region_name) = 0 AS by_region,
       grouping(product_category) = 0 AS by_category, grouping(is_promo) = 0 AS by_promo,
       year, region_name, product_category, is_promo, count(*) AS line_count,
       count(DISTINCT order_number) AS order_count, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(gross_amount) AS DECIMAL(38,2)) AS gross_total, CAST(sum(net_amount) AS DECIMAL(38,2)) AS net_total
FROM rows GROUP BY CUBE (year, region_name, product_category, is_promo) HAVING count(*) > 0"""

BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_number, product_id FROM order_lines WHERE product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS orders FROM held GROUP BY product_id)
SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, count(*) AS orders_together,
       any_value(na.orders) AS orders_a, any_value(nb.orders) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_number) FROM held)
         / (CAST(any_value(na.orders) AS DOUBLE) * any_value(nb.orders)) AS lift
FROM held a JOIN held b ON a.order_number = b.order_number AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id
GROUP BY a.product_id, b.product_id"""

ORDER_FULFILMENT_SQL = """
SELECT order_number, min(order_date) AS order_date, min(ship_date) AS first_ship_date, max(ship_date) AS last_ship_date,
       count(*) AS line_count, count(*) FILTER (WHERE ship_date IS NULL) AS open_lines,
       CASE WHEN count(*) = count(ship_date) THEN CAST(max(ship_date) - min(order_date) AS INTEGER) END AS days_to_complete
FROM order_lines GROUP BY order_number"""

FACT_TOTALS_SQL = f"""WITH fact AS ({FACT_CALENDAR_CHECKED_SQL})
SELECT count(*) AS row_count, CAST(sum(gross_amount) AS DECIMAL(38,2)) AS gross_total,
       CAST(sum(net_amount) AS DECIMAL(38,2)) AS net_total,
       count(*) FILTER (WHERE net_amount IS NULL) AS null_net_rows
FROM fact"""

FACT_COUNT_SQL = f"""WITH fact AS ({FACT_CALENDAR_CHECKED_SQL})
SELECT count(*) AS row_count FROM fact"""

SHIP_DATE_PROFILE_SQL = f"""WITH fact AS ({FACT_CALENDAR_CHECKED_SQL}), cal AS ({CALENDAR_SQL})
SELECT count(*) AS fact_rows,
       count(*) FILTER (WHERE ship_date_key IS NULL) AS null_ship_key_rows,
       count(*) FILTER (WHERE ship_date_key IS NOT NULL AND ship_date_key NOT IN (SELECT date_key FROM cal))
         AS ship_outside_calendar_rows,
       count(*) FILTER (WHERE ship_date_key < order_date_key) AS ship_before_order_rows
FROM fact"""

LOOKUP_MISSES_SQL = f"""{_FIRST_DIMS},
marks AS (
  SELECT NOT EXISTS (SELECT 1 FROM pdim p WHERE p.is_current AND p.product_id_nk = fl.product_id) AS product,
         NOT EXISTS (SELECT 1 FROM sdim s WHERE s.is_current AND s.state_id_nk = fl.customer_state_id) AS state,
         NOT EXISTS (SELECT 1 FROM flags_dim f WHERE f.code_key IS NOT DISTINCT FROM fl.code_key
                     AND f.has_discount = fl.has_discount AND f.is_promo = fl.is_promo) AS flags,
         coalesce(NOT (fl.order_date BETWEEN DATE '2018-01-01' AND DATE '2022-12-31'), TRUE) AS order_date
  FROM fl)
SELECT 'source' AS check_name, count(*) AS rows FROM marks
UNION ALL SELECT 'product', count(*) FILTER (WHERE product) FROM marks
UNION ALL SELECT 'state', count(*) FILTER (WHERE state) FROM marks
UNION ALL SELECT 'flags', count(*) FILTER (WHERE flags) FROM marks
UNION ALL SELECT 'order_date', count(*) FILTER (WHERE order_date) FROM marks
UNION ALL SELECT 'loaded', count(*) FILTER (WHERE NOT (product OR state OR flags OR order_date)) FROM marks"""

DUPLICATE_LINES_SQL = """
SELECT order_number, order_date, ship_date, product_id, customer_state_id, quantity, unit_price, discount_amount,
       promotion_code, loaded_at, count(*) AS occurrences
FROM order_lines
GROUP BY ALL HAVING count(*) > 1"""

DIMENSION_COUNTS_SQL = f"""{_FIRST_DIMS}
SELECT 'dim_date' AS dim, CAST(count(*) AS BIGINT) AS row_count FROM ({CALENDAR_SQL})
UNION ALL SELECT 'dim_product', count(*) FROM pdim WHERE is_current
UNION ALL SELECT 'dim_state', count(*) FROM sdim WHERE is_current
UNION ALL SELECT 'dim_sales_flags', count(*) FROM flags_dim WHERE is_current"""

DIMENSION_SIZES_SQL = f"""{_FIRST_DIMS}
SELECT 'dim_product' AS dim, count(*) AS row_count, count(*) FILTER (WHERE is_current) AS current_rows FROM pdim
UNION ALL SELECT 'dim_state', count(*), count(*) FILTER (WHERE is_current) FROM sdim
UNION ALL SELECT 'dim_sales_flags', count(*), count(*) FILTER (WHERE is_current) FROM flags_dim"""

CALENDAR_RANGE_SQL = f"""
SELECT count(*) AS rows, min(date) AS min_date, max(date) AS max_date FROM ({CALENDAR_SQL})"""

FIRST_DATES_SQL = f"""SELECT * FROM ({CALENDAR_SQL}) ORDER BY date LIMIT 10"""

FIRST_WEEKENDS_SQL = f"""
SELECT date, day_name, is_weekend FROM ({CALENDAR_SQL}) WHERE is_weekend ORDER BY date LIMIT 10"""

DUPLICATE_DATE_KEYS_SQL = f"""
SELECT date_key, count(*) AS repetitions FROM ({CALENDAR_SQL}) GROUP BY date_key HAVING count(*) > 1"""

FACT_ORPHAN_KEYS_SQL = f"""{_FIRST_DIMS},
fact AS ({_fact_select(True)})
SELECT 'dim_product' AS dim, product_key AS surrogate_key, count(*) AS fact_rows FROM fact f
WHERE NOT EXISTS (SELECT 1 FROM pdim d WHERE d.product_key = f.product_key) GROUP BY product_key
UNION ALL SELECT 'dim_state', state_key, count(*) FROM fact f
WHERE NOT EXISTS (SELECT 1 FROM sdim d WHERE d.state_key = f.state_key) GROUP BY state_key
UNION ALL SELECT 'dim_sales_flags', flags_key, count(*) FROM fact f
WHERE NOT EXISTS (SELECT 1 FROM flags_dim d WHERE d.flags_key = f.flags_key) GROUP BY flags_key"""

PRICE_PERIODS_SQL = f"""WITH fact AS ({FACT_POINT_IN_TIME_SQL}), {_product_snapshots('qs')},
{_history('q', 'qs', 'product_id_nk', 'product_key', _PRODUCT_ATTRS)},
marked AS (SELECT *, row_number() OVER v = 1 OR retail_price IS DISTINCT FROM lag(retail_price) OVER v AS changed
           FROM q WINDOW v AS (PARTITION BY product_id_nk ORDER BY start_date)),
periods AS (SELECT *, count(*) FILTER (WHERE changed) OVER (PARTITION BY product_id_nk ORDER BY start_date) AS period FROM marked),
bounds AS (SELECT product_id_nk, period, min(start_date) AS period_start, max(end_date) AS period_end,
                  any_value(retail_price) AS retail_price FROM periods GROUP BY ALL)
SELECT b.product_id_nk, period_start, period_end, b.retail_price, count(f.order_number) AS line_count,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(net_amount) AS DECIMAL(38,2)) AS net_total
FROM bounds b JOIN periods p ON p.product_id_nk = b.product_id_nk AND p.period = b.period
LEFT JOIN fact f ON f.product_key = p.product_key GROUP BY ALL"""

SALES_OUTLIERS_SQL = f"""WITH fact AS ({FACT_CALENDAR_CHECKED_SQL}),
totals AS (SELECT make_date(order_date_key // 10000, order_date_key // 100 % 100, order_date_key % 100) AS date,
                  sum(net_amount) AS net_total FROM fact GROUP BY ALL),
days AS (SELECT CAST(day AS DATE) AS date FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS day FROM totals)),
filled AS (SELECT date, coalesce(net_total, 0) AS net_total FROM days LEFT JOIN totals USING (date)),
expected AS (SELECT d.date, d.net_total, quantile_disc(b.net_total, 0.5) AS expected
             FROM filled d JOIN filled b ON (d.date - b.date) % 7 = 0 AND d.date - b.date BETWEEN 7 AND 91
             GROUP BY ALL HAVING count(*) = 13),
spread AS (SELECT e.date, e.net_total, e.expected, quantile_disc(abs(b.net_total - e.expected), 0.5) AS spread
           FROM expected e JOIN filled b ON (e.date - b.date) % 7 = 0 AND e.date - b.date BETWEEN 7 AND 91 GROUP BY ALL)
SELECT date, CAST(net_total AS DECIMAL(38,2)) AS net_total, CAST(expected AS DECIMAL(38,2)) AS expected,
       CAST(spread AS DECIMAL(38,2)) AS spread
FROM spread WHERE abs(net_total - expected) > 8 * spread"""

RECONCILED_FACTS_SQL = f"""WITH one AS ({FACT_CALENDAR_CHECKED_SQL}), other AS ({FACT_UNCHECKED_SQL}),
both_copies AS (SELECT *, 1 AS in_first FROM one UNION ALL SELECT *, 0 FROM other)
SELECT {_FACT_COLS}, CAST(sum(in_first) AS BIGINT) AS first_rows, CAST(sum(1 - in_first) AS BIGINT) AS second_rows
FROM both_copies GROUP BY ALL HAVING sum(in_first) <> sum(1 - in_first)"""

SALES_CORRECTIONS_SQL = """
WITH newest AS (
  SELECT DISTINCT * FROM order_lines WHERE product_id IS NOT NULL
  QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY order_number, product_id)
  UNION ALL SELECT * FROM order_lines WHERE product_id IS NULL)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS line_count,
       CAST(sum(CAST(quantity * unit_price AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS gross_total,
       CAST(sum(CAST(quantity * unit_price - discount_amount AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS net_total
FROM newest GROUP BY 1"""

# For every moment at which lines of an order arrive: what is known from then on, and when it makes the order overdue.
ORDERS_OVERDUE_SQL = """
WITH moments AS (SELECT DISTINCT order_number, loaded_at FROM order_lines),
steps AS (SELECT *, lead(loaded_at) OVER (PARTITION BY order_number ORDER BY loaded_at) AS next_at FROM moments),
known AS (SELECT s.order_number, s.loaded_at, s.next_at, min(l.order_date) AS order_date, min(l.order_date) + 30 AS due_date
          FROM steps s JOIN order_lines l ON l.order_number = s.order_number AND l.loaded_at <= s.loaded_at GROUP BY ALL),
due AS (SELECT *, greatest(loaded_at, CAST(due_date + 1 AS TIMESTAMP)) AS reported_at FROM known WHERE order_date IS NOT NULL),
late AS (SELECT d.order_number, d.order_date, d.due_date, d.reported_at, count(*) AS open_lines
         FROM due d JOIN order_lines l ON l.order_number = d.order_number AND l.loaded_at <= d.loaded_at
         WHERE (l.ship_date IS NULL OR l.ship_date > d.due_date)
           AND (d.reported_at < d.next_at OR d.next_at IS NULL AND d.reported_at <= (SELECT max(loaded_at) FROM order_lines))
         GROUP BY ALL)
SELECT order_number, order_date, CAST(due_date AS DATE) AS due_date, open_lines, reported_at
FROM late QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY reported_at) = 1"""


def _profile(table: str, column: str, kind: str) -> str:
    """What each load reads of one column; texts and timestamps have no range."""
    arrives = "t.loaded_at > coalesce(previous, TIMESTAMP '0001-01-01') AND t.loaded_at <= load"
    value = "NULL" if kind in ("string", "timestamp_ntz") else column
    return f"""SELECT load_number, '{table}' AS table_name, '{column}' AS column_name, any_value(as_of) AS as_of, count(t.here) AS row_count,
       count(t.here) - count(t.{column}) AS null_count, CAST(min({value}) AS VARCHAR) AS min_value, CAST(max({value}) AS VARCHAR) AS max_value
FROM numbered LEFT JOIN (SELECT *, 1 AS here FROM {table}) t ON {arrives if table == 'order_lines' else 't.extracted_at = as_of'}
GROUP BY load_number"""


LOAD_METRICS_SQL = f"""
WITH taken AS (SELECT extracted_at AS load FROM product_extract UNION SELECT extracted_at FROM state_extract),
loads AS (SELECT load, load AS as_of FROM taken UNION ALL
          SELECT max(loaded_at), NULL FROM order_lines HAVING max(loaded_at) > (SELECT max(load) FROM taken)),
numbered AS (SELECT *, CAST(row_number() OVER (ORDER BY load) AS INTEGER) AS load_number, lag(load) OVER (ORDER BY load) AS previous FROM loads),
profiles AS ({" UNION ALL ".join(_profile(t, f.name, f.dataType.simpleString()) for t, s in SOURCE_SCHEMAS.items() for f in s)}),
shares AS (SELECT *, CASE WHEN row_count > 0 THEN CAST(null_count AS DOUBLE) / row_count END AS null_share FROM profiles)
SELECT load_number, table_name, column_name, as_of, row_count, null_count, null_share,
       null_share - lag(null_share) OVER (PARTITION BY table_name, column_name ORDER BY load_number) AS null_share_change,
       min_value, max_value
FROM shares"""
