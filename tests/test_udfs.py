from rivulet.functions.text import explode_words
from rivulet.functions.udfs import map_rows, register_sql_functions, scalar
from rivulet.plans import inputs
from rivulet.sources.tables import read_table


def test_map_rows_and_scalar(spark):
    df = spark.createDataFrame([(1, 2), (3, 4)], "a long, b long")
    out = map_rows(df, lambda p: p.assign(c=p.a * p.b)[p.a > 1], "a long, b long, c long")
    assert [(r.a, r.c) for r in out.collect()] == [(3, 12)]
    double = scalar(lambda s: s * 2, "long")
    assert [r.x for r in df.select(double("a").alias("x")).collect()] == [2, 6]


def test_split_words_table_function_matches_builtin(spark, tables001):
    register_sql_functions(spark)
    lines = read_table(spark, tables001, "text_lines")
    lines.createOrReplaceTempView("lines_for_udtf")
    via_sql = spark.sql("SELECT l.line_id, w.pos, w.word FROM lines_for_udtf l, LATERAL split_words(l.line) w")
    builtin = explode_words(lines, "line", ["line_id"])
    assert via_sql.exceptAll(builtin).count() == 0 and builtin.exceptAll(via_sql).count() == 0
