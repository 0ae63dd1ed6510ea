"""Test tokenization, hashing and feature encoding against Spark ML transformers and the JVM."""

import json
import math

import pytest
from pyspark.ml import Pipeline, feature
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from strayflow.functions.columns import is_scorable
from strayflow.functions.hashing import (
    java_string_hash,
    murmur3,
    murmur3_bytewise_tail,
    token_buckets,
    tokenize,
)
from strayflow.operators import categories
from strayflow.operators.encoders import (
    HashedEncoder,
    OneHotEncoder,
    PassthroughEncoder,
    StandardizedEncoder,
    restore_encoder,
)
from strayflow.operators.encoding import encode
from strayflow.runtime import create_local_dataframe
from strayflow.schema import FEATURES, HASH_BUCKETS, TEXT_FEATURES
from tests.support.compare import get_physical_plan
from tests.support.records import make_connection, make_dataframe

WORDS = [
    "",
    "a",
    "sf",
    "tcp",
    "icmp",
    "https",
    "relais_privé",
    "名前",
    "𝒳y",
    "ÿ",
    "x" * 1001,
]
VALUES = [
    *WORDS,
    " ",
    " x",
    "x ",
    "a  b\tc\n",
    "no\xa0break",
    "em space",
    "\x1c",
    "İSTANBUL",
    "ΟΔΟΣ",
    "ẞ",
]


@pytest.mark.parametrize(
    ("value", "tokens"),
    [
        ("SF", ["sf"]),
        ("", [""]),
        (" x", ["", "x"]),
        (" ", []),
        ("a  b ", ["a", "", "b"]),
        ("a\xa0b", ["a\xa0b"]),
    ],
)
def test_tokenize(value, tokens):
    assert tokenize(value) == tokens


def test_token_hashes_match_spark(spark):
    hashing_tf = feature.HashingTF(numFeatures=2**31 - 1)
    sql_hashes = (
        create_local_dataframe(spark, zip(WORDS), "word string")
        .selectExpr("word", "hash(word)")
        .collect()
    )
    for word, sql_hash in sql_hashes:
        assert murmur3(word) % (2**31 - 1) == hashing_tf.indexOf(word)
        assert murmur3_bytewise_tail(word) == sql_hash
        assert java_string_hash(word) == spark._jvm.java.util.Objects.hashCode(word)


def assemble_with_mllib(df, stages):
    input_cols = [
        f"{name}_slots" if name in TEXT_FEATURES else name for name in FEATURES
    ]
    pipeline = Pipeline(
        stages=[
            *stages,
            feature.VectorAssembler(inputCols=input_cols, outputCol="vector"),
        ]
    )
    return dict(
        pipeline.fit(df)
        .transform(df)
        .select("conn_id", vector_to_array("vector"))
        .collect()
    )


def make_varied_df(spark):
    numeric_values = {
        name: type(default)(index)
        for index, (name, default) in enumerate(make_connection().items())
        if default == 0
    }
    return make_dataframe(
        spark,
        [
            make_connection(**numeric_values, service=value, flag=value[:2])
            for value in VALUES + VALUES[3:6]
        ],
    )


def test_hashed_vectors_match_ml_pipeline(spark):
    df, stages = make_varied_df(spark), []
    for name, num_buckets in HASH_BUCKETS.items():
        stages.append(feature.Tokenizer(inputCol=name, outputCol=f"{name}_tokens"))
        stages.append(
            feature.HashingTF(
                inputCol=f"{name}_tokens",
                outputCol=f"{name}_slots",
                numFeatures=num_buckets,
            )
        )
    assert dict(
        encode(df, HashedEncoder(), ["conn_id"]).collect()
    ) == assemble_with_mllib(df, stages)


def test_onehot_vectors_match_ml_pipeline(spark):
    df = make_varied_df(spark).filter("service != ''")
    stages = []
    for name in TEXT_FEATURES:
        stages.append(feature.StringIndexer(inputCol=name, outputCol=f"{name}_rank"))
        stages.append(
            feature.OneHotEncoder(inputCol=f"{name}_rank", outputCol=f"{name}_slots")
        )
    df = df.unionByName(
        make_dataframe(spark, [make_connection(conn_id=-1, protocol_type="udp")])
    )
    assert dict(
        encode(df, categories.fit_onehot(df), ["conn_id"]).collect()
    ) == assemble_with_mllib(df, stages)


def test_onehot_distinguishes_dropped_category_from_unseen_category(spark):
    df = create_local_dataframe(
        spark, zip(["tcp", "icmp", "udp", "gre", "TCP", None]), "protocol string"
    )
    encoder = OneHotEncoder({"protocol": ["tcp", "icmp", "udp"]}, features=["protocol"])
    vectors = dict(encode(df, encoder, ["protocol"], keep_unscorable=True).collect())
    assert vectors == {
        "tcp": [1, 0],
        "icmp": [0, 1],
        "udp": [0, 0],
        "gre": None,
        "TCP": None,
        None: None,
    }


def test_large_vocabulary_is_indexed_by_join_and_not_inlined_in_plan(spark):
    constants = {name: F.lit(value) for name, value in make_connection().items()}
    df = (
        spark.range(210_000)
        .withColumns(constants)
        .withColumn("service", F.expr("lpad(id, 6, '0')"))
    )
    indexed_df = categories.index_values(df, categories.rank_vocabulary(df), ["id"])
    assert indexed_df.filter("service_index = id AND flag_index = 0").count() == 210_000

    encoder = categories.fit_onehot(df)
    test_df = make_dataframe(
        spark,
        [
            make_connection(service="209999"),
            make_connection(service="new"),
            make_connection(service=None),
        ],
    )
    unseen_df = test_df.select(encoder.unseen_features())
    assert encoder.dims == 38 + 209_999 and unseen_df.collect() == [
        ([],),
        (["service"],),
        ([],),
    ]
    assert "000007" not in get_physical_plan(indexed_df) + get_physical_plan(unseen_df)


def test_sql_tokens_and_buckets_match_encoder(spark):
    actual = (
        categories.tokenize_values(make_varied_df(spark))
        .filter("feature = 'service'")
        .collect()
    )
    expected = {value: (tokenize(value), token_buckets(value, 16)) for value in VALUES}
    assert {row.value: row[3:] for row in actual} == expected


def test_wide_onehot_vectors_are_encoded_in_chunks(spark):
    df = spark.range(3000, numPartitions=1).selectExpr("string(id) AS name")
    encoder = OneHotEncoder({"name": [str(i) for i in range(3001)]}, features=["name"])
    assert (
        encode(df, encoder, ["name"])
        .filter("array_position(features, 1D) = int(name) + 1")
        .count()
        == 3000
    )


def test_encoder_and_column_filter_skip_the_same_rows(spark):
    invalid_cases = [{name: None} for name in FEATURES] + [
        {"serror_rate": value} for value in (math.nan, math.inf, -math.inf)
    ]
    valid_cases = [
        {"service": ""},
        {"duration": -1},
        {"src_bytes": 2**63 - 1},
        {"serror_rate": 1.7e308},
    ]
    df = make_dataframe(
        spark,
        [make_connection(**overrides) for overrides in valid_cases + invalid_cases],
    )
    for valid_df in (
        encode(df, HashedEncoder(), ["conn_id"]),
        df.filter(is_scorable()),
    ):
        assert sorted(row.conn_id for row in valid_df.collect()) == list(
            range(len(valid_cases))
        )


def test_hashed_encoder_supports_custom_schema(spark):
    df = create_local_dataframe(
        spark, [(2.5, "TCP tcp icmp", 7)], "`unit price` double, route string, hops int"
    )
    encoder = HashedEncoder(["unit price", "route", "hops"], {"route": 8})
    assert encode(df, encoder).first().features == [2.5, 0, 0, 2, 0, 0, 1, 0, 0, 7]


@pytest.mark.parametrize(
    "encoder",
    [
        HashedEncoder(hash_name="spark1"),
        OneHotEncoder({name: VALUES for name in TEXT_FEATURES}),
        StandardizedEncoder(
            PassthroughEncoder("embedding", 2), [0.1, 1 / 3], [0.0, math.pi]
        ),
    ],
)
def test_encoder_json_round_trip(encoder):
    restored = restore_encoder(json.loads(json.dumps(encoder.describe())))
    assert restored == encoder != HashedEncoder()
    assert restored.slots == encoder.slots
