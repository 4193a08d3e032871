"""The whole load: stored pages, geocoder responses and feeds into the four base tables.

Order of writes: quarantine of rejected rows, new homes, new rents (whose
listing must be a home by then), new rates, new index closes, and the audit.
Every run compares its candidates with the tables as they stand, so a second run,
or a retry after a stop between two writes, only completes what is missing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rentmart import schemas
from rentmart.operators import load
from rentmart.plans.warehouse import AppendTable
from rentmart.sources import feeds
from rentmart.sources.geocoder import geocode_cache as build_geocode_cache

AUDIT_SCHEMA = "table_name string, rows_before bigint, rows_loaded bigint, rows_after bigint"

BASE_TABLES = ["homes", "rents", "interest_rates", "index_close"]
BASE_KEYS = {"homes": ["prop_id"], "rents": ["prop_id", "date"], "interest_rates": ["date"],
             "index_close": ["date"]}


@dataclass
class RawInputs:
    """The stored inputs of one load."""

    listing_pages: DataFrame
    geocode_responses: DataFrame
    rate_downloads: DataFrame
    quote_feed: DataFrame


def base_tables(seed_dir: str | None, append_dir: str) -> dict[str, AppendTable]:
    """The four base tables, read from ``seed_dir`` (if given) plus ``append_dir``, appended to ``append_dir``."""
    out = {}
    for name in BASE_TABLES:
        seed = [f"{seed_dir.rstrip('/')}/{name}.parquet"] if seed_dir else []
        out[name] = AppendTable(name=name, schema=schemas.TABLES[name], keys=BASE_KEYS[name],
                                write_path=f"{append_dir.rstrip('/')}/{name}", read_paths=seed,
                                partition_by=["date"] if name == "rents" else [])
    return out


def write_geocode_cache(spark: SparkSession, responses: DataFrame, path: str) -> DataFrame:
    """Build the geocoder look-up table, write it to ``path`` and return it read back."""
    build_geocode_cache(responses).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@dataclass
class JudgedListings:
    """What a load found on its pages, each part written once: all cards, and the candidates beside what is stored."""

    cards: DataFrame
    properties: DataFrame
    prices: DataFrame


def judge_listings(cards: DataFrame, cache: DataFrame, homes: DataFrame, rents: DataFrame, work_dir: str,
                   order: list[str] | None = None) -> JudgedListings:
    """Write the candidates of parsed ``cards`` with what the load needs to know of each.

    Pages are parsed, first cards geocoded and candidates compared with homes
    and rents only here; inserts and reports read the result. A lost executor
    costs a re-read.
    """
    def written(name: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{work_dir}/{name}")
        return cards.sparkSession.read.parquet(f"{work_dir}/{name}")

    cards = written("cards", cards)
    properties = written("properties", load.judged_properties(load.property_candidates(cards, cache, order), homes))
    stored = load.stored_keys(rents, cards.select("snapshot_date"))
    return JudgedListings(cards, properties, written("prices", load.judged_prices(load.price_candidates(cards, order), stored, properties)))


def judged_inputs(inputs: RawInputs, homes: DataFrame, rents: DataFrame, work_dir: str) -> JudgedListings:
    """:func:`judge_listings` of the stored pages and geocoder responses."""
    return judge_listings(load.parsed_cards(inputs.listing_pages), build_geocode_cache(inputs.geocode_responses), homes, rents, work_dir)


def load_listings(found: JudgedListings, spark: SparkSession, tables: dict[str, AppendTable], work_dir: str) -> dict[str, int]:
    """Quarantine rejects, then append new homes and then new rents. Returns rows loaded per table."""
    (load.constraint_violations(found.cards, found.properties, found.prices)
     .write.mode("overwrite").parquet(f"{work_dir}/rejected"))
    return {"homes": tables["homes"].append(load.accepted_properties(found.properties)),
            "rents": tables["rents"].append(load.accepted_prices(found.prices))}


def load_feeds(spark: SparkSession, inputs: RawInputs, tables: dict[str, AppendTable]) -> dict[str, int]:
    """Append new rates and new index closes. Returns rows loaded per table."""
    rates, closes = tables["interest_rates"], tables["index_close"]
    loaded_rates = rates.insert_new(spark, load.new_rates(feeds.rates_csv(inputs.rate_downloads), rates.read(spark)))
    loaded_closes = closes.insert_new(
        spark, load.new_closes(feeds.latest_close(inputs.quote_feed), closes.read(spark)))
    return {"interest_rates": loaded_rates, "index_close": loaded_closes}


def snapshot_ingest(spark: SparkSession, inputs: RawInputs, tables: dict[str, AppendTable],
                    work_dir: str) -> DataFrame:
    """Run the whole load and return its audit: table_name, rows_before, rows_loaded, rows_after.

    The audit is also written to ``work_dir/audit``. rows_after is checked
    against the count read back after the appends.
    """
    before = {name: tables[name].count(spark) for name in BASE_TABLES}
    found = judged_inputs(inputs, tables["homes"].read(spark), tables["rents"].read(spark), work_dir)
    loaded = load_listings(found, spark, tables, work_dir)
    loaded.update(load_feeds(spark, inputs, tables))
    rows = []
    for name in BASE_TABLES:
        after = tables[name].count(spark)
        if after != before[name] + loaded[name]:
            raise RuntimeError(f"{name}: {before[name]} + {loaded[name]} rows loaded, {after} read back")
        rows.append((name, before[name], loaded[name], after))
    audit = spark.createDataFrame(rows, AUDIT_SCHEMA)
    audit.write.mode("overwrite").parquet(f"{work_dir}/audit")
    return spark.read.parquet(f"{work_dir}/audit")


def append_new_prices(spark: SparkSession, inputs: RawInputs, tables: dict[str, AppendTable],
                      work_dir: str) -> DataFrame:
    """Append this load's new price rows to rents (homes are not written) and return rents read back.

    Prices of listings that are neither homes nor valid new properties are
    not appended, exactly as in the whole load.
    """
    rents = tables["rents"]
    found = judged_inputs(inputs, tables["homes"].read(spark), rents.read(spark), work_dir)
    rents.append(load.accepted_prices(found.prices))
    return rents.read(spark)
