"""Independent DuckDB SQL equivalents of the listing jobs, used as expected results in tests."""

_COLUMNS_SQL = """listing_id, title, rating, ratings_count, final_price, discount, what_customers_said,
    seller_name, videos, seller_information, variations"""
_COLUMN_NAMES = [name.strip() for name in _COLUMNS_SQL.split(",")]

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def _trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def _parse_integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try({expr}::BIGINT) END"


def _parse_double_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '{_DECIMAL_PATTERN}') AND isfinite(try({expr}::DOUBLE))
        THEN try({expr}::DOUBLE) END"""


def _fill_nulls_sql(relation: str) -> str:
    return f"""(SELECT * REPLACE (
        coalesce(discount, 0) AS discount,
        coalesce(what_customers_said, 'No Review') AS what_customers_said,
        coalesce(seller_name, 'Unknown Seller') AS seller_name,
        coalesce(videos, 'No video') AS videos,
        coalesce(seller_information, 'Not available') AS seller_information,
        coalesce(variations, 'No variations') AS variations) FROM {relation})"""


_PRICE_WITHOUT_SYMBOLS = """regexp_replace(final_price, '[₹,"]', '', 'g')"""
_PARSED_PRICE = _parse_double_sql(_trim_sql(_PRICE_WITHOUT_SYMBOLS))


def _with_amounts_sql(relation: str) -> str:
    return f"""(SELECT *, final_price * ratings_count AS total_amount
        FROM (SELECT * REPLACE ({_PARSED_PRICE} AS final_price) FROM {relation}))"""


_NORMALIZED_LISTINGS = """(SELECT * REPLACE (
    if(isnan(rating), NULL, rating) AS rating,
    if(isnan(discount), NULL, discount) AS discount) FROM raw_listings)"""
_DEDUPLICATED = f"(SELECT DISTINCT * FROM {_fill_nulls_sql(_NORMALIZED_LISTINGS)})"

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'
_PARSED_CSV_CTES = f"""
WITH records AS (
    SELECT *, regexp_full_match(record_text, '({_FIELD_PATTERN})(,({_FIELD_PATTERN})){{10}}') AS sound
    FROM listing_csv),
split AS (
    SELECT file_date, (file_name, record_no) AS origin, [
        CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END
        FOR raw IN regexp_extract_all(record_text || ',', '({_FIELD_PATTERN}),', 1)] AS texts
    FROM records WHERE sound AND record_no > 0),
fields AS (
    SELECT file_date, origin, [
        CASE WHEN t NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'None') THEN t END
        FOR t IN texts] AS f
    FROM split),
dated({_COLUMNS_SQL}, file_date, origin) AS (
    SELECT {_parse_integer_sql("f[1]")}, f[2], {_parse_double_sql("f[3]")}, {_parse_integer_sql("f[4]")}, f[5],
        {_parse_double_sql("f[6]")}, f[7], f[8], f[9], f[10], f[11], file_date, origin
    FROM fields),
typed AS (SELECT {_COLUMNS_SQL} FROM dated)
"""

LOADED_LISTING_FILES = f"{_PARSED_CSV_CTES} SELECT * FROM typed"

CLEANED_LISTING_FILES = f"""{_PARSED_CSV_CTES},
deduplicated AS (SELECT DISTINCT * FROM {_fill_nulls_sql("typed")})
SELECT * FROM {_with_amounts_sql("deduplicated")}
"""

FIRST_LISTINGS = f"""{_PARSED_CSV_CTES},
stages AS (
    SELECT 'loaded' AS stage, {_COLUMNS_SQL}, origin FROM dated
    UNION ALL SELECT 'cleaned', {_COLUMNS_SQL}, min(origin) FROM {_fill_nulls_sql("dated")} GROUP BY ALL),
shown AS (
    SELECT * REPLACE (if(stage = 'cleaned', final_price, NULL) AS final_price),
        final_price AS price_text,
        (row_number() OVER (PARTITION BY stage ORDER BY origin))::INTEGER AS position
    FROM stages)
SELECT stage, position, {_COLUMNS_SQL.replace("final_price", "price_text, final_price")}, total_amount
FROM {_with_amounts_sql("shown")} WHERE position <= 5
"""

LISTING_FILE_PROFILE = f"""{_PARSED_CSV_CTES},
names AS (SELECT unnest({_COLUMN_NAMES}) AS column_name, unnest(range(1, 12))::INTEGER AS position),
cells AS (SELECT unnest(f) AS cell, unnest(range(1, 12)) AS place FROM fields)
SELECT column_name, position,
    CASE WHEN count(cell) = 0 THEN 'double'
        WHEN count({_parse_integer_sql("cell")}) = count(cell) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '{_DECIMAL_PATTERN}')) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(place) - count(cell) AS missing_count, count(place) AS row_count, 11 AS column_count
FROM names LEFT JOIN cells ON place = position
GROUP BY column_name, position
"""

INFERRED_LISTING_SCHEMA = f"""
SELECT position, column_name, inferred_type FROM ({LISTING_FILE_PROFILE})
"""

LISTING_LOAD_HISTORY = f"""{_PARSED_CSV_CTES},
firsts AS (SELECT min(file_date) AS file_date FROM {_fill_nulls_sql("dated")} GROUP BY {_COLUMNS_SQL})
SELECT file_date, count(DISTINCT file_name) AS file_count,
    count(*) FILTER (record_no > 0) AS record_count,
    count(*) FILTER (record_no > 0 AND NOT sound) AS malformed_count,
    (SELECT count(*) FROM firsts WHERE firsts.file_date = records.file_date) AS added_rows,
    (SELECT count(*) FROM firsts WHERE firsts.file_date <= records.file_date) AS total_rows
FROM records GROUP BY file_date
"""

LISTINGS_AS_TEXT = f"SELECT columns(*)::VARCHAR FROM {_NORMALIZED_LISTINGS}"

LISTINGS_WITH_NUMBERS_FILLED = f"""
SELECT * REPLACE (coalesce(discount, 0) AS discount) FROM {_NORMALIZED_LISTINGS}
"""

LISTINGS_WITH_TEXT_FILLED = f"""
WITH noted AS (SELECT *, discount AS sent_discount FROM {_NORMALIZED_LISTINGS})
SELECT * EXCLUDE (sent_discount) REPLACE (sent_discount AS discount) FROM {_fill_nulls_sql("noted")}
"""

_TEXT_COLUMNS = [
    n
    for n in _COLUMN_NAMES
    if n not in ("listing_id", "rating", "ratings_count", "discount")
]

LISTINGS_WITH_TEXT_STRIPPED = f"""
SELECT * REPLACE ({", ".join(f"{_trim_sql(name)} AS {name}" for name in _TEXT_COLUMNS)}) FROM {_NORMALIZED_LISTINGS}
"""

EXPORTED_LISTINGS = f"""
SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)}) FROM {_NORMALIZED_LISTINGS}
"""

PRICES_WITHOUT_SYMBOLS = f"""
SELECT listing_id, final_price, {_PRICE_WITHOUT_SYMBOLS} AS unmarked_price FROM raw_listings
"""

LISTING_AMOUNTS = f"""
SELECT listing_id, final_price, ratings_count, total_amount FROM {_with_amounts_sql("raw_listings")}
"""

DISTINCT_LISTINGS = (
    f"SELECT *, count(*) AS copies FROM {_NORMALIZED_LISTINGS} GROUP BY ALL"
)

HIGH_RATED_LISTINGS = f"SELECT * FROM {_DEDUPLICATED} WHERE rating > 4"

PROJECTED_LISTINGS = f"SELECT title, rating, final_price FROM {_DEDUPLICATED}"

CLEANED_LISTINGS = f"SELECT * FROM {_with_amounts_sql(_DEDUPLICATED)}"

LISTING_SHAPE = "SELECT count(*) AS row_count, 11 AS column_count FROM raw_listings"

LISTING_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) - count({name}) AS missing_count FROM {_NORMALIZED_LISTINGS}"
    for name in _COLUMN_NAMES
)

PARSED_PRICES = f"""
SELECT final_price AS price_text, count(*) AS row_count, {_PARSED_PRICE} AS price,
    CASE WHEN price IS NOT NULL THEN 'parsed' WHEN {_trim_sql(_PRICE_WITHOUT_SYMBOLS)} = '' THEN 'empty'
        ELSE 'unreadable' END AS outcome
FROM raw_listings WHERE final_price IS NOT NULL GROUP BY final_price
"""

CLEANING_AUDIT = f"""
SELECT (SELECT count(*) FROM raw_listings) AS input_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM {_NORMALIZED_LISTINGS})) AS distinct_rows,
    (SELECT 6 * count(*) - count(discount) - count(what_customers_said) - count(seller_name)
        - count(videos) - count(seller_information) - count(variations)
        FROM {_NORMALIZED_LISTINGS}) AS filled_cells,
    count(*) AS cleaned_rows,
    count(*) - count(final_price) AS missing_prices,
    count(final_price) - count({_PARSED_PRICE}) AS unreadable_prices,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ({CLEANED_LISTINGS})))
        AS leftover_duplicates
FROM {_DEDUPLICATED}
"""

SELLER_SCORECARD = f"""
SELECT seller_name, count(*) AS listing_count, count(*) FILTER (rating > 4) AS high_rated_count,
    avg(rating) AS avg_rating, avg(final_price) AS avg_price, avg(discount) AS avg_discount,
    sum(total_amount) AS total_amount
FROM ({CLEANED_LISTINGS}) GROUP BY seller_name
"""

TOP_RATED_LISTINGS = f"""
WITH candidates AS (
    SELECT DISTINCT listing_id, title, rating, ratings_count, final_price, total_amount
    FROM {_with_amounts_sql(_NORMALIZED_LISTINGS)} WHERE rating > 4 AND total_amount IS NOT NULL)
SELECT CASE WHEN final_price < 1000 THEN 'Budget' WHEN final_price <= 3000 THEN 'Mid-Range'
        ELSE 'Premium' END AS price_tier,
    (rank() OVER (PARTITION BY price_tier ORDER BY total_amount DESC))::INTEGER AS amount_rank, *
FROM candidates QUALIFY amount_rank <= 20
"""

CONFLICTING_PRICES = f"""
SELECT listing_id, count(DISTINCT final_price) AS price_count, min(final_price) AS min_price,
    max(final_price) AS max_price
FROM {_with_amounts_sql("raw_listings")} WHERE listing_id IS NOT NULL
GROUP BY listing_id HAVING price_count > 1
"""
