from decimal import Decimal

from pyspark.sql import functions as F

from learnlytics.functions import json_rules as J
from learnlytics.operators.ingest import clean, reject_counts, scan_lines
from learnlytics.sources.logs import SPECS


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def test_only_complete_objects_are_valid(spark):
    # deliberately malformed lines, made up for the test
    cases = {
        '{"a":1}': True, "{}": True, '[{"a":1}]': False, "null": False, "5": False, '{"a":1': False, "": False,
        "   ": False, '{"a":1} xyz': False, '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False,
        "{'a':'q'}": True, "{a:1}": False, '{"a":NaN}': True, '  {"a":1}  ': True, '{"a":"x\ty"}': False,
        '"str"': False, "true": False, '{"a":1}]': False,
    }
    out = dict(scan_lines(_lines(spark, list(cases)), "t").select("line", "valid").collect())
    assert out == cases


def test_int_rule_truncates_defaults_and_rejects(spark):
    lines = ['{"uid":7.9,"paymoney":"1","siteid":"-7.9","vip_id":"x","dt":"d","dn":"w"}',
             '{"paymoney":null,"siteid":99999999999,"vip_id":"12","dt":"d","dn":"w"}']
    got = clean(_lines(spark, lines), SPECS["clean_member_payment"]).orderBy(F.col("vip_id").asc_nulls_first()).collect()
    assert [(r.uid, r.siteid, r.vip_id) for r in got] == [(7, -7, None), (0, None, 12)]
    assert got[1].paymoney is None and got[0].paymoney == "1"


def test_dec1_rounds_half_up_and_question_scores_default_to_zero(spark):
    lines = ['{"pointid":1,"score":83.86880766562163}', '{"pointid":2,"score":83.85}', '{"pointid":3,"score":"83.84"}',
             '{"pointid":4,"score":"-"}', '{"pointid":5}']
    got = dict(clean(_lines(spark, lines), SPECS["clean_point"]).select("pointid", "score").collect())
    assert got == {1: Decimal("83.9"), 2: Decimal("83.9"), 3: Decimal("83.8"), 4: None, 5: None}
    q = clean(_lines(spark, ['{"questionid":1}', '{"questionid":2,"score":"abc","splitscore":2.25}']),
              SPECS["clean_question"])
    assert sorted((r.questionid, r.score, r.splitscore) for r in q.collect()) == [
        (1, Decimal("0.0"), Decimal("0.0")), (2, Decimal("0.0"), Decimal("2.3"))]


def test_member_masking(spark):
    # made-up members, names, passwords and phone numbers for the test
    lines = ['{"uid":1,"fullname":"Robin","password":"secret","phone":"13800001234"}',
             '{"uid":2,"fullname":"","phone":"123"}', '{"uid":3,"fullname":"王小明","phone":"138000012345"}']
    got = {r.uid: (r.fullname, r.password, r.phone) for r in clean(_lines(spark, lines), SPECS["clean_member"]).collect()}
    assert got == {1: ("Rxx", "******", "138*****1234"), 2: (None, "******", None), 3: ("王xx", "******", "138*****1234")}


def test_registration_source_and_domain_spellings(spark):
    lines = [f'{{"uid":{i},"regsource":"{c}","webA":"a.example"}}' for i, c in enumerate(["1", "2", "3", "4", "9", ""])]
    lines.append('{"uid":6,"domain":"d.example"}')
    got = {r.uid: (r.regsourcename, r.domain) for r in clean(_lines(spark, lines), SPECS["clean_registration"]).collect()}
    assert [got[i][0] for i in range(7)] == ["PC", "Mobile", "App", "WeChat", "other", "other", "other"]
    assert got[0][1] == "a.example" and got[6][1] == "d.example"


def test_sales_ids_stay_null_and_times_parse_as_utc(spark, ):
    lines = ['{"courseid":"-","orderid":"o1","discount":"-","sellmoney":"12.5","createtime":"2024-07-01 10:00:00"}',
             '{"orderid":"o2","createtime":"2023/13/45"}']
    got = clean(_lines(spark, lines), SPECS["clean_cart"]).orderBy("orderid").collect()
    assert got[0].courseid is None and got[0].discount is None and got[0].sellmoney == Decimal("12.5000")
    assert got[0].createtime.isoformat().startswith("2024-07-01T10:00")
    assert got[1].courseid is None and got[1].createtime is None
    pay = clean(_lines(spark, ['{"orderid":"o","createitme":"2024-07-02 00:00:01","createtime":"x"}']),
                SPECS["clean_course_payment"]).first()
    assert pay.createtime.isoformat().startswith("2024-07-02T00:00:01")


def test_reject_counts(spark):
    # made-up valid, repeated and broken lines
    scanned = scan_lines(_lines(spark, ['{"a":1}', '{"a":1}', '{"a":1}', "bad", "bad", "{}"]), "t")
    r = reject_counts(scanned).first()
    assert (r.lines_read, r.lines_valid, r.lines_rejected, r.repeated_lines) == (6, 4, 2, 3)


def test_declared_schemas_match_the_cleansing_output(spark):
    empty = spark.createDataFrame([], "line string")
    for key, spec in SPECS.items():
        assert clean(empty, spec).schema.simpleString() == spec.schema.simpleString(), key


def test_alternative_key_spellings(spark):
    def one(key, line):
        return clean(_lines(spark, [line]), SPECS[key]).first()

    assert one("clean_course", '{"courseid":1,"sequnece":"s1","sequence":"s2"}').sequence == "s1"
    assert one("clean_course", '{"courseid":1,"sequnece":null,"sequence":"s2"}').sequence == "s2"
    assert one("clean_point", '{"pointid":1,"sequece":"7"}').sequence == "7"
    assert one("clean_point", '{"pointid":1}').typelistids is None
    assert one("clean_point_question", '{"pointid":1,"questionid":2,"questtype":"3"}').questype == 3
    assert one("clean_point_question", '{"pointid":1,"questionid":2,"questype":4}').questype == 4
    assert one("clean_chapter", '{"chapterid":1,"status":"live","showstatus":"shown"}').status == "live"
    assert one("clean_question_type", '{"questypeid":1,"description":"single"}').description == "single"
    assert one("clean_answer", '{"userid":"12","score":"-","question_answer":1}').score is None
    assert one("clean_answer", '{"userid":"12","score":NaN}').userid == 12
    assert one("clean_paper", '{"paperid":1,"totalscore":102.647}').totalscore == Decimal("102.6")


def test_single_quoted_object_is_read(spark):
    row = clean(_lines(spark, ["{'dn':'webA'}"]), SPECS["clean_answer"]).first()
    assert (row.userid, row.score, row.dn, row.dt) == (0, None, "webA", None)


def test_text_that_closes_the_line_early_is_invalid(spark):
    # made-up broken lines
    lines = ['{"a":1}]}', '{"a":1}] junk }', '{"a":1}]{"b":2}', '{"a":1},{"b":2}', '{"a":1}', "{}"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    valid = [r.line for r in df.where(J.is_json_object(df.line)).collect()]
    assert valid == ['{"a":1}', "{}"]
    parsed = df.selectExpr("line", J.parse_sql("line", ["a"]) + " AS o").selectExpr(J.rows_sql("o", "line"))
    assert [r.a for r in parsed.collect()] == ["1", None]
