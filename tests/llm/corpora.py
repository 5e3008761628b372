"""Small synthetic test corpora and naive reference implementations shared by several tests."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

from brandweave import llm
from brandweave.llm.corpus import CORPUS_SCHEMAS
from tests import brute_force
from tests.support import create_df

# Column names that the operators use for their own output and intermediate columns.
CLASHING_COLUMNS = """
    address before candidate content count fingerprint host index kept key label length lot position row score serial
    shard size start tag token verdict version words
""".split()


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeiourstnlkm", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


def odd_corpus():
    """Return edge-case tables with null, blank, very long, duplicate and near-duplicate texts, and incomplete URLs."""
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "o n e",
        "one two",
        "É é",
        "é é",
        "a\xa0b c",
        "a b\x0bc\x0c",
        "😀 😀 😀 😀",
    ]
    texts += [
        "x" * 300_000,
        generate_text(0, 70_000),
        generate_text(0, 70_000) + " end",
        f"{generate_text(1, 40)}\n{generate_text(99, 20)}",
    ]
    texts += [
        generate_text(seed % 20, 300) + suffix
        for seed in range(25)
        for suffix in ("", " ", " more")
    ]
    sources = ["a", "a", "B", "é", None, "", "😀"]
    urls = [
        None,
        "",
        "example.net/en/",
        "http://",
        "http://NET/",
        "http://net",
        "http://a.net?x=/",
        "x://notnet/",
    ]
    urls += [
        "http://Ä.Example.NET/en/#/",
        "http://example.net/EN/",
        "http://myexample.net/en/",
        "http://a.net:80/",
    ]
    urls += [
        "http://a.com/?u=http://example.com/de/",
        "http://a.com/b.net/",
        "http://a\n.org/fr/\n",
    ]
    urls += ["://.example.com/de/x"]
    return {
        "documents": [
            {"doc_id": 50 - i, "text": text, "source": sources[i % 7]}
            for i, text in enumerate(texts)
        ],
        "labels": [
            {
                "doc_id": i,
                "quality": (1, 1, 0, None)[i % 4],
                "toxic": (0, 1, None)[i % 3],
            }
            for i in range(60)
        ],
        "pages": [
            {"page_id": i, "url": url, "html": url and f"<p>{url}"}
            for i, url in enumerate(urls)
        ],
        "benchmark": [
            {"item_id": i or None, "text": text}
            for i, text in enumerate([generate_text(99, 20), None, "", "one"])
        ],
    }


def write_corpus(folder, **tables):
    """Write all corpus tables to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def create_df_with_clashing_columns(spark, data, schema="doc_id long, text string"):
    """Create a DataFrame from tuples, adding columns whose names could collide with an operator's own."""
    return create_df(spark, data, schema).withColumns(
        {name: lit("clutter") for name in CLASHING_COLUMNS}
    )


def run_reference_sql(query, folder):
    """Run the query's reference SQL on the corpus in DuckDB and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in CORPUS_SCHEMAS:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        sql_path = Path(llm.__file__).with_name("sql") / f"{query.__name__}.sql"
        return conn.sql(sql_path.read_text()).to_arrow_table()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


def find_near_duplicate_groups(fingerprints):
    """Group IDs connected by a Hamming distance of at most 2, given a dict of ID to fingerprint."""
    return brute_force.groups(
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
