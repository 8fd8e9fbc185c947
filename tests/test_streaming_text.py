"""Streaming word counts and keyed running state equal their batch forms."""

import pytest
from pyspark.sql import functions as F

from rivulet.plans import keyed, text
from rivulet.session import scratch_path
from rivulet.streaming.keyed_state import running_sum
from rivulet.streaming.runner import run_available, stream_folder
from rivulet.streaming.text import run_word_count_parquet, run_word_count_text_rolling


def _split(spark, src, out, order_col, parts):
    df = spark.read.parquet(src)
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        df.where((F.col(order_col) >= lo + i * step) & (F.col(order_col) < lo + (i + 1) * step)).coalesce(1).write.parquet(
            f"{out}/part{i}"
        )
    return f"{out}/*"


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def lines_dir(spark, tables001):
    return _split(spark, f"{tables001}/text_lines.parquet", scratch_path(spark, "lines-in"), "line_id", 3)


def test_word_count_parquet_stream_equals_batch(spark, tables001, lines_dir):
    out = scratch_path(spark, "wc-parquet")
    run_word_count_parquet(spark, lines_dir, out, max_files_per_trigger=1)
    got = spark.read.parquet(f"{out}/data")
    assert got.select("bucket").distinct().count() > 1
    assert _same(got.select("line_id", "pos", "word", "count"), text.word_count_stream_parquet(spark, tables001))


def test_word_count_text_files_keep_their_size(spark, tables001, lines_dir):
    out = scratch_path(spark, "wc-text")
    schema = spark.read.parquet(lines_dir).schema
    run_word_count_text_rolling(stream_folder(spark, lines_dir, schema, 1), out, prefix="wc", suffix=".txt", max_bytes=20_000)
    expected = text.word_count_stream_text_rolling(spark, tables001)
    assert _same(spark.read.parquet(f"{out}/data").select(expected.columns), expected)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out}/files/batch=*/wc-*.txt")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    sizes = [f.getLen() for f in files]
    assert len({str(f.getPath().getParent()) for f in files}) == 3  # one folder for each micro-batch
    assert max(sizes) <= 20_000 and len(sizes) < 1.1 * sum(sizes) / 20_000 + 4
    assert _same(spark.read.text(f"{out}/files/batch=*/wc-*.txt").select(F.col("value").alias("line")), expected.select("line"))


def test_each_writer_gets_a_bounded_share(spark, lines_dir, monkeypatch):
    monkeypatch.setattr("rivulet.streaming.text.WRITER_BYTES", 5_000)
    out = scratch_path(spark, "wc-writers")
    run_word_count_text_rolling(stream_folder(spark, lines_dir, spark.read.parquet(lines_dir).schema), out)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out}/files/batch=0/*")
    sizes = [f.getLen() for f in path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)]
    assert len(sizes) > 1 and max(sizes) <= 5_000


def test_keyed_running_state_stream_equals_batch(spark, tables001):
    src = _split(spark, f"{tables001}/keyed_values.parquet", scratch_path(spark, "kv-in"), "seq", 3)
    out = scratch_path(spark, "kv-out")
    schema = spark.read.parquet(src).schema
    s = running_sum(stream_folder(spark, src, schema, 1), key="k", order=["seq"], value="v")
    run_available(s.select("seq", "k", "cnt", "total"), checkpoint=f"{out}/_checkpoint", sink_format="parquet", path=f"{out}/data")
    assert _same(spark.read.parquet(f"{out}/data"), keyed.keyed_running_state(spark, tables001))


def test_lowest_two_changelog_per_micro_batch(spark):
    from rivulet.streaming.changelog import fold_changes, run_lowest_visits_changelog

    # made-up visits, one per micro-batch
    rows = [("Mary", "./home"), ("Bob", "./cart"), ("Mary", "./prod?id=1"), ("Liz", "./home"), ("Bob", "./prod?id=3")]
    root = scratch_path(spark, "clicks")
    for i, (u, url) in enumerate(rows):
        spark.createDataFrame([(i, u, url)], "seq long, user string, url string").coalesce(1).write.parquet(f"{root}/in/p{i}")
    run_lowest_visits_changelog(spark, f"{root}/in/*", f"{root}/out", n=2, max_files_per_trigger=1)
    changes = spark.read.parquet(f"{root}/out/changes")
    assert changes.select("batch_id").distinct().count() == 5
    assert sorted((r.rank, r.user, r.cnt) for r in fold_changes(changes).collect()) == [(1, "Liz", 1), (2, "Bob", 2)]
    first = changes.where("batch_id = 0").collect()
    assert [(r.is_add, r.user, r.cnt) for r in first] == [(True, "Mary", 1)]


def test_cached_dimension_reloads_after_ttl(spark):
    from rivulet.streaming.lookup import CachedDimension

    now = [0.0]
    dim = CachedDimension(lambda: spark.range(3), ttl_seconds=10, clock=lambda: now[0])
    dim.current()
    now[0] = 5
    dim.current()
    assert dim.loads == 1
    now[0] = 11
    dim.current()
    assert dim.loads == 2


def test_debounce_stream_equals_batch(spark, tables001):
    from rivulet.streaming.keyed_state import debounce_stream

    src = spark.read.parquet(f"{tables001}/keyed_values.parquet").where("v IS NOT NULL")
    root = scratch_path(spark, "debounce")
    n = src.count()
    for i in range(3):
        src.where((F.col("seq") >= i * n // 3) & ((F.col("seq") < (i + 1) * n // 3) | F.lit(i == 2))).coalesce(1).write.parquet(
            f"{root}/in/p{i}"
        )
    # a made-up far-future row closes the input so every held row is released
    end = src.limit(1).withColumn("seq", F.lit(10**12)).withColumn("v", F.lit(10**6)).withColumn(
        "arrival_ts", F.lit("2200-01-01 00:00:00").cast("timestamp")
    )
    end.write.parquet(f"{root}/in/p9")
    schema = spark.read.parquet(f"{root}/in/*").schema
    s = debounce_stream(stream_folder(spark, f"{root}/in/*", schema, 1), key="v", clock="arrival_ts", order=["seq"],
                        hold_below=5, delay_seconds=5)
    run_available(s.select("seq", "k", "v", "emit_ts", "delayed"), checkpoint=f"{root}/_checkpoint",
                  sink_format="parquet", path=f"{root}/out")
    got = spark.read.parquet(f"{root}/out").where(F.col("seq") < 10**12)
    assert _same(got, keyed.keyed_delayed_emit(spark, tables001))


@pytest.mark.parametrize("retract", [True, False])
def test_count_changelog_stream_equals_batch(spark, tables001, retract):
    from rivulet.plans import visits
    from rivulet.streaming.keyed_state import count_changelog

    src = _split(spark, f"{tables001}/page_visits.parquet", scratch_path(spark, "pv-in"), "seq", 3)
    schema = spark.read.parquet(src).schema
    s = count_changelog(stream_folder(spark, src, schema, 1), key="user", order=["seq"], value="url", seq="seq",
                        retract=retract)
    out = scratch_path(spark, "pv-out")
    run_available(s, checkpoint=f"{out}/_checkpoint", sink_format="parquet", path=f"{out}/data")
    got = spark.read.parquet(f"{out}/data")
    batch = visits.visits_count_retract(spark, tables001) if retract else visits.visits_count_upsert(spark, tables001)
    assert sorted(map(tuple, got.select(*batch.columns).collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_ttl_and_idle_restart_streams_equal_batch(spark, tables001):
    from rivulet.streaming.keyed_state import idle_restart_sum, ttl_value

    src = _split(spark, f"{tables001}/keyed_values.parquet", scratch_path(spark, "kv2-in"), "seq", 3)
    schema = spark.read.parquet(src).schema
    out = scratch_path(spark, "kv2-out")
    s = ttl_value(stream_folder(spark, src, schema, 1), key="k", order=["seq"], clock="arrival_ts", value="v", ttl_seconds=10)
    run_available(s.select("seq", "k", "v", "prev_v"), checkpoint=f"{out}/ttl/_checkpoint", sink_format="parquet",
                  path=f"{out}/ttl/data")
    assert _same(spark.read.parquet(f"{out}/ttl/data"), keyed.state_ttl_last_value(spark, tables001))
    s = idle_restart_sum(stream_folder(spark, src, schema, 1), key="k", order=["seq"], clock="arrival_ts", value="v",
                         idle_seconds=60)
    run_available(s.select("seq", "k", "run_cnt", "run_total"), checkpoint=f"{out}/idle/_checkpoint",
                  sink_format="parquet", path=f"{out}/idle/data")
    assert _same(spark.read.parquet(f"{out}/idle/data"), keyed.idle_key_restart_sum(spark, tables001))


def test_order_totals_upserted_to_an_index(spark, tables001, tmp_path):
    import glob
    import json
    import time
    import uuid

    from rivulet.plans import inputs
    from rivulet.plans.publish import order_total_documents
    from rivulet.sinks.search_index import index_partitions
    from rivulet.streaming.publish import order_totals_to_index

    sink_dir = str(tmp_path)

    def make_sender():
        # stands in for the index: each bulk body lands in its own file
        def send(body):
            with open(f"{sink_dir}/{time.time_ns():020d}-{uuid.uuid4().hex}.ndjson", "w", encoding="utf-8") as fh:
                fh.write(body)

        return send

    src = _split(spark, f"{tables001}/order_stream.parquet", scratch_path(spark, "orders-in"), "order_id", 3)
    schema = spark.read.parquet(src).schema
    order_totals_to_index(stream_folder(spark, src, schema, 1), index="order_totals",
                          publish=lambda lines, _: index_partitions(lines, make_sender, 42),
                          checkpoint=scratch_path(spark, "idx-ckpt"))
    docs = {}
    sizes = []
    for path in sorted(glob.glob(f"{sink_dir}/*.ndjson")):
        lines = open(path, encoding="utf-8").read().splitlines()
        sizes.append(len(lines) // 2)
        for action, source in zip(lines[::2], lines[1::2]):
            docs[json.loads(action)["index"]["_id"]] = json.loads(source)
    assert max(sizes) <= 42
    expected = {r.doc_id: r.asDict() for r in order_total_documents(inputs.orders(spark, tables001)).collect()}
    assert docs == expected


def test_length_histogram_stream_equals_batch(spark, tables001, lines_dir):
    from rivulet.streaming.text import run_length_histogram

    out = scratch_path(spark, "hist")
    changes = []
    run_length_histogram(spark, lines_dir, out, max_files_per_trigger=1,
                         on_change=lambda prev, cur, bid: changes.append((bid, prev.count(), cur.count())))
    final = spark.read.parquet(f"{out}/outer/batch={max(c[0] for c in changes)}")
    assert len(changes) == 3
    assert _same(final, text.text_length_histogram_upsert(spark, tables001))


def test_word_count_upserts_fold_to_batch_counts(spark, tables001, lines_dir):
    from rivulet.streaming.text import run_word_count_upserts, run_word_running_totals

    root = scratch_path(spark, "wc-upserts")
    run_word_count_upserts(spark, lines_dir, f"{root}/ck1",
                           lambda df, bid: df.withColumn("batch", F.lit(bid)).write.mode("append").parquet(f"{root}/up"),
                           max_files_per_trigger=1)
    ups = spark.read.parquet(f"{root}/up")
    assert ups.select("batch").distinct().count() == 3
    folded = ups.groupBy("word").agg(F.max_by("count", "batch").alias("count"))
    assert _same(folded, text.word_count_jdbc_upsert(spark, tables001))
    run_word_running_totals(spark, lines_dir, f"{root}/ck2",
                            lambda df, bid: df.write.mode("append").parquet(f"{root}/ins"), max_files_per_trigger=1)
    assert _same(spark.read.parquet(f"{root}/ins"), text.word_running_totals_jdbc_insert(spark, tables001))


def test_count_window_average_stream_equals_batch(spark, tables001):
    from rivulet.streaming.keyed_state import count_window_average

    src = _split(spark, f"{tables001}/keyed_values.parquet", scratch_path(spark, "kv3-in"), "seq", 3)
    schema = spark.read.parquet(src).schema
    out = scratch_path(spark, "kv3-out")
    s = count_window_average(stream_folder(spark, src, schema, 1), key="k", order=["seq"], value="v", seq="seq")
    run_available(s, checkpoint=f"{out}/_checkpoint", sink_format="parquet", path=f"{out}/data")
    assert _same(spark.read.parquet(f"{out}/data"), keyed.count_window_average(spark, tables001))


def test_pairs_debounce_stream_equals_batch(spark, tables001):
    from rivulet.streaming.topics import run_pairs_debounce

    src = spark.read.parquet(f"{tables001}/topic_messages.parquet")
    root = scratch_path(spark, "pairs")
    mid = src.selectExpr("percentile_approx(unix_micros(timestamp), 0.5)").first()[0]
    src.where(F.unix_micros("timestamp") < mid).coalesce(1).write.parquet(f"{root}/in/p0")
    src.where(F.unix_micros("timestamp") >= mid).coalesce(1).write.parquet(f"{root}/in/p1")
    # a made-up far-future record closes the input so every held pair is released
    end = src.where("topic = 'shop.pairs'").limit(1).withColumn("offset", F.lit(-1).cast("long")).withColumn(
        "value", F.encode(F.lit("0,1000"), "UTF-8")).withColumn("timestamp", F.lit("2200-01-01 00:00:00").cast("timestamp"))
    end.write.parquet(f"{root}/in/p2")
    run_pairs_debounce(spark, f"{root}/in/*", f"{root}/out", max_files_per_trigger=1)
    got = spark.read.parquet(f"{root}/out/data").where("offset >= 0")
    assert _same(got, keyed.pairs_topic_delayed_emit(spark, tables001))


def test_word_count_per_batch_method_equals_batch(spark, tables001, lines_dir):
    from rivulet.streaming.text import run_word_count_parquet_batched

    out = scratch_path(spark, "wc-batched")
    run_word_count_parquet_batched(spark, lines_dir, out, max_files_per_trigger=1)
    got = spark.read.parquet(f"{out}/data")
    assert got.select("batch").distinct().count() == 3 and got.select("bucket").distinct().count() > 1
    assert _same(got.select("line_id", "pos", "word", "count"), text.word_count_stream_parquet(spark, tables001))


def test_topic_replay_start_and_checkpoint_precedence(spark, tables001):
    from rivulet.streaming.topics import replay_topic_export

    src = spark.read.parquet(f"{tables001}/topic_messages.parquet")
    root = scratch_path(spark, "replay")
    src.coalesce(1).write.parquet(f"{root}/in/p0")
    replay_topic_export(spark, f"{root}/in/*", f"{root}/latest", start="latest")
    assert spark.read.parquet(f"{root}/latest/data").count() == 0
    # made-up records with a broker time after the first start
    fresh = src.limit(3).withColumn("timestamp", F.lit("2200-01-01 00:00:00").cast("timestamp"))
    fresh.coalesce(1).write.parquet(f"{root}/in/p1")
    replay_topic_export(spark, f"{root}/in/*", f"{root}/latest", start="earliest")
    assert spark.read.parquet(f"{root}/latest/data").count() == 3
    replay_topic_export(spark, f"{root}/in/*", f"{root}/earliest", start="earliest")
    assert spark.read.parquet(f"{root}/earliest/data").count() == src.count() + 3
