"""Jobs over fetched raw records (``brewery_fetches``).

Cleaning operators applied one at a time, the deterministic silver rows,
and data-quality reports on the raw fetches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.jobs.tables import fetches
from tierlake.operators import clean, profile
from tierlake.operators import dates as dating
from tierlake.operators.aggregate import count_by as count_rows_by
from tierlake.operators.aggregate import with_share
from tierlake.operators.dedup import dedup_by_key as keep_any_per_key
from tierlake.operators.dedup import dedup_first_by_key as keep_first_per_key
from tierlake.operators.json_records import to_json_lines as serialise_json_lines
from tierlake.plans.silver import rejected_rows, silver_from_records
from tierlake.plans.spec import BREWERIES
from tierlake.schemas import GOLD_COUNT, GOLD_DIMENSIONS, RAW_COLUMNS

SPEC = BREWERIES
SEQ = "fetch_seq"
# Columns of a cleaned record as the silver steps leave them, fetch order kept.
CLEAN_RECORD_COLUMNS = (
    "id", "fetch_seq", "name", "brewery_type", "address_1", "address_2", "address_3", "city",
    "state_province", "postal_code", "country", "longitude", "latitude", "phone", "website_url",
    "has_website", "has_phone", "has_geolocation", "cleaned_phone", "cleaned_postal_code",
)
# Fetch bookkeeping that is not part of a brewery record.
FETCH_COLUMNS = ("batch_no", "pos", "fetched_at")


def dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fetched copy per exact id, the smallest by content (null ids are one group)."""
    return keep_any_per_key(fetches(spark, tables_dir), SPEC.key)


def dedup_first_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first-arrived copy (smallest fetch_seq) per exact id, for reproducible rebuilds."""
    return keep_first_per_key(fetches(spark, tables_dir), SPEC.key, [SEQ])


def count_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw fetches per country, state_province, city and brewery_type, uncleaned."""
    return count_rows_by(fetches(spark, tables_dir), GOLD_DIMENSIONS, "total")


def lowercase_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """brewery_type of every fetch lower-cased, not trimmed."""
    df = fetches(spark, tables_dir).select(SEQ, "brewery_type")
    return clean.lowercase_columns(df, SPEC.lowercase)


def presence_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Website and phone presence of every fetch, judged before empty strings are nulled."""
    df = fetches(spark, tables_dir).select(SEQ, "website_url", "phone")
    return clean.presence_flags(df, dict(SPEC.presence_flags)).select(SEQ, "has_website", "has_phone")


def all_present_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every fetch has both coordinates (NaN and zero count as present)."""
    flag, cols = SPEC.all_present
    df = fetches(spark, tables_dir).select(SEQ, *cols)
    return clean.all_present_flag(df, flag, cols).select(SEQ, flag)


def fill_from_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """address_1 from street and state_province from state where they are null."""
    df = fetches(spark, tables_dir).select(SEQ, "address_1", "state_province", "street", "state")
    return clean.fill_from_fallback(df, dict(SPEC.fallbacks)).select(SEQ, "address_1", "state_province")


def normalize_title_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """city, country and state_province trimmed of spaces and title-cased."""
    df = fetches(spark, tables_dir).select(SEQ, "city", "country", "state_province")
    return clean.normalize_title_case(df, SPEC.title_case)


def digits_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digit-only copies of phone and postal code beside the originals."""
    df = fetches(spark, tables_dir).select(SEQ, "phone", "postal_code")
    return clean.digits_only(df, dict(SPEC.digits))


def drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches without the helper columns street and state (absent day columns ignored)."""
    return clean.drop_columns(fetches(spark, tables_dir), SPEC.drop)


def empty_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every empty string of every string column as null; other types untouched."""
    return clean.empty_to_null(fetches(spark, tables_dir))


def require_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches that have an id, a name, a country and a state_province."""
    return clean.require_columns(fetches(spark, tables_dir), SPEC.required)


def assign_ingest_date(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """A reproducible ingest day in 2023..2025 for every fetch, keyed on fetch_seq."""
    df = fetches(spark, tables_dir).select(SEQ)
    return dating.assign_ingest_date(df, [SEQ], 2023, 2025, seed)


def date_partition_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-padded year, month and day text of each fetch time."""
    df = fetches(spark, tables_dir).select(SEQ, "fetched_at")
    return dating.date_partition_columns(df, "fetched_at").drop("fetched_at")


def to_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fetch as one JSON line holding the sixteen raw fields, nulls kept."""
    return serialise_json_lines(fetches(spark, tables_dir), RAW_COLUMNS).select(SEQ, "value")


def _clean_records(spark: SparkSession, tables_dir: str, outputs: Sequence[str] | None = None) -> DataFrame:
    raw = fetches(spark, tables_dir).drop(*FETCH_COLUMNS)
    return silver_from_records(raw, SPEC, [SEQ], outputs)


def silver_clean_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of the fetches: first copy per id, cleaned and validated."""
    return _clean_records(spark, tables_dir).select(*CLEAN_RECORD_COLUMNS)


def brewery_type_counts_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breweries of each type per city, from silver rows, without writing files."""
    rows = _clean_records(spark, tables_dir, GOLD_DIMENSIONS)
    return count_rows_by(rows, GOLD_DIMENSIONS, GOLD_COUNT)


def breweries_by_country_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breweries of each type per country with the type's share of the country."""
    rows = _clean_records(spark, tables_dir, ["country", "brewery_type"])
    counts = count_rows_by(rows, ["country", "brewery_type"], GOLD_COUNT)
    return with_share(counts, GOLD_COUNT, "share", within=["country"])


def contact_coverage_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: silver breweries with a website, a phone, coordinates, a usable phone."""
    outputs = ["country", "has_website", "has_phone", "has_geolocation", "cleaned_phone"]
    return _clean_records(spark, tables_dir, outputs).groupBy("country").agg(
        F.count(F.lit(1)).alias("breweries"),
        F.count_if("has_website").alias("with_website"),
        F.count_if("has_phone").alias("with_phone"),
        F.count_if("has_geolocation").alias("with_geolocation"),
        F.count("cleaned_phone").alias("with_clean_phone"),
    )


def geolocation_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geolocated silver breweries whose coordinates are NaN, out of range or zero."""
    rows = profile.geolocation_anomalies(
        _clean_records(spark, tables_dir, ["id", "latitude", "longitude", "has_geolocation"])
    )
    return rows.select("id", "latitude", "longitude", "anomaly")


def silver_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated, cleaned fetches that validation drops, with what each one lacks.

    The quarantine rows are written to ``silver/breweries_rejects`` of a
    fresh lake folder and returned as read back from there.
    """
    from tierlake.plans.lake import LakeLayout
    from tierlake.workspace import new_run_dir

    raw = fetches(spark, tables_dir).drop(*FETCH_COLUMNS)
    rejects = rejected_rows(raw, SPEC, [SEQ], SPEC.required).select("id", SEQ, "missing")
    path = LakeLayout(new_run_dir(spark, "silver-rejects")).silver_rejects
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.schema("id string, fetch_seq bigint, missing array<string>").parquet(path)


def lost_valid_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids silver loses because the kept first copy is invalid while another copy is valid."""
    raw = fetches(spark, tables_dir).drop(*FETCH_COLUMNS)
    return profile.lost_valid_ids(raw, SPEC, SEQ)


def null_empty_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, empty strings, blanks and NaNs of each raw column."""
    return profile.null_empty_profile(fetches(spark, tables_dir), RAW_COLUMNS)


def id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that differ only by case or surrounding spaces."""
    return profile.id_variants(fetches(spark, tables_dir), "id")


def duplicate_fetch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breweries fetched more than once: copies, distinct versions, first and last fetch."""
    return profile.duplicate_fetch_report(fetches(spark, tables_dir), "id", RAW_COLUMNS, SEQ)


def conflicting_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For breweries fetched in differing versions, the raw columns that disagree."""
    return profile.conflicting_copies(fetches(spark, tables_dir), "id", RAW_COLUMNS)


def distinct_breweries_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct breweries and fetches per normalised country."""
    return profile.distinct_keys_by_group(fetches(spark, tables_dir), "country", "id")


def approx_distinct_breweries_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct breweries per normalised country, with exact fetches."""
    return profile.distinct_keys_by_group(fetches(spark, tables_dir), "country", "id", approximate=True)


# DuckDB SQL stating each job's expected rows, over views named like the tables.
# Spark's title case is stated word by word; ß at a word start title-cases to "Ss".
def _title_case_sql(expr: str) -> str:
    word = "CASE WHEN w[1] = 'ß' THEN 'Ss' || w[2:] ELSE upper(w[1]) || w[2:] END"
    return f"array_to_string(list_transform(string_split(lower(trim({expr}, ' ')), ' '), lambda w: {word}), ' ')"


_STRING_COLS = [c for c in RAW_COLUMNS if c not in ("longitude", "latitude")]

RAW_PLACE_TYPE_COUNTS_SQL = """
SELECT country, state_province, city, brewery_type, count(*) AS total
FROM brewery_fetches GROUP BY ALL
"""

FIRST_COPY_PER_ID_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetch_seq) AS rn FROM brewery_fetches
) WHERE rn = 1
"""

LOWERCASED_TYPE_SQL = "SELECT fetch_seq, lower(brewery_type) AS brewery_type FROM brewery_fetches"

PRESENCE_FLAGS_SQL = """
SELECT fetch_seq, website_url IS NOT NULL AS has_website, phone IS NOT NULL AS has_phone FROM brewery_fetches
"""

GEOLOCATION_FLAG_SQL = """
SELECT fetch_seq, latitude IS NOT NULL AND longitude IS NOT NULL AS has_geolocation FROM brewery_fetches
"""

FALLBACK_FILLED_SQL = """
SELECT fetch_seq, coalesce(address_1, street) AS address_1, coalesce(state_province, state) AS state_province
FROM brewery_fetches
"""

TITLE_CASED_PLACES_SQL = f"""
SELECT fetch_seq, {_title_case_sql('city')} AS city, {_title_case_sql('country')} AS country,
       {_title_case_sql('state_province')} AS state_province
FROM brewery_fetches
"""

DIGIT_ONLY_CODES_SQL = """
SELECT fetch_seq, phone, postal_code,
       regexp_replace(phone, '[^0-9]', '', 'g') AS cleaned_phone,
       regexp_replace(postal_code, '[^0-9]', '', 'g') AS cleaned_postal_code
FROM brewery_fetches
"""

WITHOUT_HELPER_COLUMNS_SQL = "SELECT * EXCLUDE (street, state) FROM brewery_fetches"

EMPTY_STRINGS_NULLED_SQL = "SELECT fetch_seq, batch_no, pos, fetched_at, " + ", ".join(
    f"nullif({c}, '') AS {c}" if c in _STRING_COLS else c for c in RAW_COLUMNS
) + " FROM brewery_fetches"

REQUIRED_PRESENT_SQL = """
SELECT * FROM brewery_fetches
WHERE id IS NOT NULL AND name IS NOT NULL AND country IS NOT NULL AND state_province IS NOT NULL
"""

INGEST_DATES_SQL = """
SELECT fetch_seq,
       DATE '2023-01-01' + CAST(('0x' || substr(md5('42:' || fetch_seq), 1, 8))::BIGINT % 1096 AS INTEGER)
         AS ingest_date
FROM brewery_fetches
"""

FETCH_DAY_LABELS_SQL = """
SELECT fetch_seq, strftime(fetched_at, '%Y') AS year, strftime(fetched_at, '%m') AS month,
       strftime(fetched_at, '%d') AS day
FROM brewery_fetches
"""

# Steps 2-8 of the silver cleaning over every copy (no deduplication, no filter).
_CLEANED_COPIES_SQL = f"""
SELECT nullif(id, '') AS id, fetch_seq, nullif(name, '') AS name,
       nullif(lower(brewery_type), '') AS brewery_type,
       nullif(coalesce(address_1, street), '') AS address_1,
       nullif(address_2, '') AS address_2, nullif(address_3, '') AS address_3,
       nullif({_title_case_sql('city')}, '') AS city,
       nullif({_title_case_sql('coalesce(state_province, state)')}, '') AS state_province,
       nullif(postal_code, '') AS postal_code,
       nullif({_title_case_sql('country')}, '') AS country,
       longitude, latitude, nullif(phone, '') AS phone, nullif(website_url, '') AS website_url,
       website_url IS NOT NULL AS has_website, phone IS NOT NULL AS has_phone,
       latitude IS NOT NULL AND longitude IS NOT NULL AS has_geolocation,
       nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS cleaned_phone,
       nullif(regexp_replace(postal_code, '[^0-9]', '', 'g'), '') AS cleaned_postal_code,
       id AS raw_id
FROM brewery_fetches
"""

_FIRST_CLEANED_SQL = f"""
SELECT * EXCLUDE (rn, raw_id) FROM (
  SELECT *, row_number() OVER (PARTITION BY raw_id ORDER BY fetch_seq) AS rn FROM ({_CLEANED_COPIES_SQL})
) WHERE rn = 1
"""

SILVER_CLEAN_RECORDS_SQL = f"""
SELECT * FROM ({_FIRST_CLEANED_SQL})
WHERE id IS NOT NULL AND name IS NOT NULL AND country IS NOT NULL AND state_province IS NOT NULL
"""

SILVER_PLACE_TYPE_COUNTS_SQL = f"""
SELECT country, state_province, city, brewery_type, count(*) AS total_breweries
FROM ({SILVER_CLEAN_RECORDS_SQL}) GROUP BY ALL
"""

SILVER_COUNTRY_TYPE_SHARES_SQL = f"""
SELECT country, brewery_type, count(*) AS total_breweries,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM ({SILVER_CLEAN_RECORDS_SQL}) GROUP BY country, brewery_type
"""

CONTACT_COVERAGE_SQL = f"""
SELECT country, count(*) AS breweries, count_if(has_website) AS with_website,
       count_if(has_phone) AS with_phone, count_if(has_geolocation) AS with_geolocation,
       count(cleaned_phone) AS with_clean_phone
FROM ({SILVER_CLEAN_RECORDS_SQL}) GROUP BY country
"""

GEOLOCATION_ANOMALIES_SQL = f"""
SELECT id, latitude, longitude,
       CASE WHEN isnan(latitude) OR isnan(longitude) THEN 'nan'
            WHEN latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180 THEN 'out_of_range'
            WHEN latitude = 0 AND longitude = 0 THEN 'zero' END AS anomaly
FROM ({SILVER_CLEAN_RECORDS_SQL})
WHERE has_geolocation AND (isnan(latitude) OR isnan(longitude) OR latitude < -90 OR latitude > 90
      OR longitude < -180 OR longitude > 180 OR (latitude = 0 AND longitude = 0))
"""

SILVER_REJECTS_SQL = f"""
SELECT id, fetch_seq,
       list_filter([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN name IS NULL THEN 'name' END,
                    CASE WHEN country IS NULL THEN 'country' END,
                    CASE WHEN state_province IS NULL THEN 'state_province' END], lambda x: x IS NOT NULL)
         AS missing
FROM ({_FIRST_CLEANED_SQL})
WHERE id IS NULL OR name IS NULL OR country IS NULL OR state_province IS NULL
"""

LOST_VALID_IDS_SQL = f"""
WITH copies AS (
  SELECT raw_id AS id, fetch_seq,
         id IS NOT NULL AND name IS NOT NULL AND country IS NOT NULL AND state_province IS NOT NULL AS valid
  FROM ({_CLEANED_COPIES_SQL}) WHERE raw_id IS NOT NULL AND raw_id <> ''
)
SELECT id, min(fetch_seq) AS kept_seq, min(fetch_seq) FILTER (WHERE valid) AS valid_seq,
       count(*) FILTER (WHERE valid) AS valid_copies
FROM copies GROUP BY id
HAVING NOT arg_min(valid, fetch_seq) AND count(*) FILTER (WHERE valid) > 0
"""

NULL_EMPTY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    + (
        f"count(*) FILTER (WHERE {c} = '') AS empties, "
        f"count(*) FILTER (WHERE {c} <> '' AND regexp_matches({c}, '^[ \\t\\xA0]+$')) AS blanks, 0 AS nans"
        if c in _STRING_COLS
        else f"0 AS empties, 0 AS blanks, count(*) FILTER (WHERE isnan({c})) AS nans"
    )
    + " FROM brewery_fetches"
    for c in RAW_COLUMNS
)

ID_VARIANTS_SQL = """
SELECT lower(trim(id, ' ')) AS norm_id, count(DISTINCT id) AS variants, count(*) AS fetches
FROM brewery_fetches WHERE id IS NOT NULL AND lower(trim(id, ' ')) <> ''
GROUP BY 1 HAVING count(DISTINCT id) >= 2
"""

DUPLICATE_FETCHES_SQL = f"""
SELECT id, count(*) AS copies, count(DISTINCT ({", ".join(RAW_COLUMNS)})) AS versions,
       min(fetch_seq) AS first_seq, max(fetch_seq) AS last_seq
FROM brewery_fetches WHERE id IS NOT NULL AND id <> ''
GROUP BY id HAVING count(*) >= 2
"""

CONFLICTING_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT id, '{c}' AS column, count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) "
    f"AS distinct_values FROM brewery_fetches WHERE id IS NOT NULL AND id <> '' GROUP BY id "
    f"HAVING count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) >= 2"
    for c in RAW_COLUMNS
    if c != "id"
)

DISTINCT_BREWERIES_BY_COUNTRY_SQL = f"""
SELECT nullif({_title_case_sql('country')}, '') AS country,
       count(DISTINCT CASE WHEN id <> '' THEN id END) AS breweries, count(*) AS fetches
FROM brewery_fetches GROUP BY 1
"""
