"""The raw batch logs and the detail table each one becomes.

Every log is a table of JSON lines (column ``line``); the member and quiz dimension logs share a
table and are told apart by its ``log`` column. A :class:`LogSpec` names the detail table, where
its lines come from, and how each output column is read (see ``functions.json_rules``).

Column kinds: ``text``; ``int`` (missing is 0); ``int_null`` (missing is NULL); ``dec1``;
``dec1_zero`` (0.0 when missing or not numeric); ``money`` (decimal(18,4)); ``ts`` (UTC timestamp).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Spark type of each column kind.
KIND_TYPES = {
    "text": T.StringType(), "int": T.IntegerType(), "int_null": T.IntegerType(),
    "dec1": T.DecimalType(10, 1), "dec1_zero": T.DecimalType(10, 1), "money": T.DecimalType(18, 4),
    "ts": T.TimestampType(),
}


@dataclass(frozen=True)
class Col:
    name: str
    kind: str = "text"
    keys: tuple[str, ...] = ()

    @property
    def json_keys(self) -> tuple[str, ...]:
        return self.keys or (self.name,)


@dataclass(frozen=True)
class LogSpec:
    key: str  # cleansing job name, e.g. "clean_ad"
    table: str  # detail table written by the daily loads
    source: str  # raw table holding the lines
    log: str | None  # value of the ``log`` column, for shared dimension tables
    columns: tuple[Col, ...]
    partitions: tuple[str, ...] = ("dt", "dn")

    @property
    def json_keys(self) -> list[str]:
        return [k for c in self.columns for k in c.json_keys]

    @property
    def schema(self) -> T.StructType:
        """Schema of the detail table."""
        return T.StructType([T.StructField(c.name, KIND_TYPES[c.kind]) for c in self.columns])


def _cols(spec: str) -> tuple[Col, ...]:
    """Parse ``"a:int b c:dec1 d<-x|y"``: name, optional kind, optional key spellings."""
    out = []
    for token in spec.split():
        name, _, rest = token.partition(":")
        kind = rest or "text"
        keys: tuple[str, ...] = ()
        if "<-" in name:
            name, _, alts = name.partition("<-")
            keys = tuple(alts.split("|"))
        if "<-" in kind:
            kind, _, alts = kind.partition("<-")
            keys = tuple(alts.split("|"))
        out.append(Col(name, kind, keys))
    return tuple(out)


MEMBER_DIM = "member_dim_lines"
QUIZ_DIM = "quiz_dim_lines"

SPECS: dict[str, LogSpec] = {
    s.key: s
    for s in [
        # member logs
        LogSpec("clean_ad", "dwd_base_ad", MEMBER_DIM, "baseadlog", _cols("adid:int adname dn"), ("dn",)),
        LogSpec(
            "clean_website", "dwd_base_website", MEMBER_DIM, "baswewebsite",
            _cols("siteid:int sitename siteurl delete:int createtime:ts creator dn"), ("dn",),
        ),
        LogSpec(
            "clean_member", "dwd_member", "member_lines", None,
            _cols(
                "uid:int ad_id:int birthday email fullname iconurl lastlogin mailaddr memberlevel password "
                "paymoney phone qq register regupdatetime unitname userip zipcode dt dn"
            ),
        ),
        LogSpec(
            "clean_registration", "dwd_member_regtype", "regtype_lines", None,
            _cols(
                "uid:int appkey appregurl bdp_uuid createtime domain<-webA|domain isranreg regsource "
                "regsourcename websiteid:int dt dn"
            ),
        ),
        LogSpec(
            "clean_member_payment", "dwd_pcentermempaymoney", "member_pay_lines", None,
            _cols("uid:int paymoney siteid:int vip_id:int dt dn"),
        ),
        LogSpec(
            "clean_vip_level", "dwd_vip_level", MEMBER_DIM, "pcenterMemViplevel",
            _cols("vip_id:int vip_level start_time end_time last_modify_time max_free min_free next_level operator dn"),
            ("dn",),
        ),
        # quiz dimension logs and answers
        LogSpec(
            "clean_chapter", "dwd_qz_chapter", QUIZ_DIM, "QzChapter",
            _cols(
                "chapterid:int chapterlistid:int chaptername sequence showstatus status creator createtime "
                "courseid:int chapternum:int outchapterid:int dt dn"
            ),
        ),
        LogSpec(
            "clean_chapter_list", "dwd_qz_chapter_list", QUIZ_DIM, "QzChapterList",
            _cols("chapterlistid:int chapterlistname courseid:int chapterallnum:int sequence status creator createtime dt dn"),
        ),
        LogSpec(
            "clean_point", "dwd_qz_point", QUIZ_DIM, "QzPoint",
            _cols(
                "pointid:int courseid:int pointname pointyear chapter creator createtime status modifystatus "
                "excisenum:int pointlistid:int chapterid:int sequence<-sequence|sequece pointdescribe pointlevel "
                "typelist score:dec1 thought remid pointnamelist typelistids pointlist dt dn"
            ),
        ),
        LogSpec(
            "clean_point_question", "dwd_qz_point_question", QUIZ_DIM, "QzPointQuestion",
            _cols("pointid:int questionid:int questype:int<-questtype|questype creator createtime dt dn"),
        ),
        LogSpec(
            "clean_site_course", "dwd_qz_site_course", QUIZ_DIM, "QzSiteCourse",
            _cols(
                "sitecourseid:int siteid:int courseid:int sitecoursename coursechapter sequence status creator "
                "createtime helppaperstatus servertype boardid:int showstatus dt dn"
            ),
        ),
        LogSpec(
            "clean_course", "dwd_qz_course", QUIZ_DIM, "QzCourse",
            _cols(
                "courseid:int majorid:int coursename coursechapter sequence<-sequnece|sequence isadvc creator "
                "createtime status chapterlistid:int pointlistid:int dt dn"
            ),
        ),
        LogSpec(
            "clean_course_subject", "dwd_qz_course_edusubject", QUIZ_DIM, "QzCourseEduSubject",
            _cols("courseeduid:int edusubjectid:int courseid:int creator createtime majorid:int dt dn"),
        ),
        LogSpec(
            "clean_quiz_website", "dwd_qz_website", QUIZ_DIM, "QzWebsite",
            _cols(
                "siteid:int sitename domain sequence multicastserver templateserver status creator createtime "
                "multicastgateway multicastport dt dn"
            ),
        ),
        LogSpec(
            "clean_major", "dwd_qz_major", QUIZ_DIM, "QzMajor",
            _cols(
                "majorid:int businessid:int siteid:int majorname shortname status sequence creator createtime "
                "columm_sitetype dt dn"
            ),
        ),
        LogSpec(
            "clean_business", "dwd_qz_business", QUIZ_DIM, "QzBusiness",
            _cols("businessid:int businessname sequence status creator createtime siteid:int dt dn"),
        ),
        LogSpec(
            "clean_paper_view", "dwd_qz_paper_view", QUIZ_DIM, "QzPaperView",
            _cols(
                "paperviewid:int paperid:int paperviewname paperparam openstatus explainurl iscontest contesttime "
                "conteststarttime contestendtime contesttimelimit dayiid:int status creator createtime "
                "paperviewcatid:int modifystatus description papertype downurl paperuse paperdifficult testreport "
                "paperuseshow dt dn"
            ),
        ),
        LogSpec(
            "clean_center_paper", "dwd_qz_center_paper", QUIZ_DIM, "QzCenterPaper",
            _cols("paperviewid:int centerid:int openstatus sequence creator createtime dt dn"),
        ),
        LogSpec(
            "clean_paper", "dwd_qz_paper", QUIZ_DIM, "QzPaper",
            _cols(
                "paperid:int papercatid:int courseid:int paperyear chapter suitnum papername status creator "
                "createtime totalscore:dec1 chapterid:int chapterlistid:int dt dn"
            ),
        ),
        LogSpec(
            "clean_center", "dwd_qz_center", QUIZ_DIM, "QzCenter",
            _cols(
                "centerid:int centername centeryear centertype openstatus centerparam description creator "
                "createtime sequence provideuser centerviewtype stage dt dn"
            ),
        ),
        LogSpec(
            "clean_question", "dwd_qz_question", QUIZ_DIM, "QzQuestion",
            _cols(
                "questionid:int parentid:int questypeid:int quesviewtype:int content answer analysis limitminute "
                "score:dec1_zero splitscore:dec1_zero status optnum:int lecture creator createtime modifystatus "
                "attanswer questag vanalysisaddr difficulty quesskill vdeoaddr dt dn"
            ),
        ),
        LogSpec(
            "clean_question_type", "dwd_qz_question_type", QUIZ_DIM, "QzQuestionType",
            _cols(
                "quesviewtype:int viewtypename questypeid:int description status creator createtime "
                "papertypename sequence remark splitscoretype dt dn"
            ),
        ),
        LogSpec(
            "clean_answer", "dwd_qz_member_paper_question", "answer_lines", None,
            _cols(
                "userid:int paperviewid:int chapterid:int sitecourseid:int questionid:int majorid:int useranswer "
                "istrue lasttime opertype paperid:int spendtime:int score:dec1 question_answer:int dt dn"
            ),
        ),
        # course sales: every value arrives as text
        LogSpec(
            "clean_sale_course", "dwd_sale_course", "sale_course_lines", None,
            _cols(
                "courseid:int_null coursename status pointlistid:int_null majorid:int_null chapterid:int_null "
                "chaptername edusubjectid:int_null edusubjectname teacherid:int_null teachername coursemanager "
                "money:money dt dn"
            ),
        ),
        LogSpec(
            "clean_course_payment", "dwd_course_pay", "course_pay_lines", None,
            _cols("orderid discount:money paymoney:money createtime:ts<-createitme|createtime dt dn"),
        ),
        LogSpec(
            "clean_cart", "dwd_course_shopping_cart", "cart_lines", None,
            _cols("courseid:int_null orderid coursename discount:money sellmoney:money createtime:ts dt dn"),
        ),
    ]
}

MEMBER_LOGS = ("clean_ad", "clean_website", "clean_member", "clean_registration", "clean_member_payment", "clean_vip_level")
QUIZ_LOGS = (
    "clean_chapter", "clean_chapter_list", "clean_point", "clean_point_question", "clean_site_course",
    "clean_course", "clean_course_subject", "clean_quiz_website", "clean_major", "clean_business",
    "clean_paper_view", "clean_center_paper", "clean_paper", "clean_center", "clean_question",
    "clean_question_type", "clean_answer",
)
SALES_LOGS = ("clean_sale_course", "clean_cart", "clean_course_payment")

RAW_LOG_TABLES = (
    "member_lines", "regtype_lines", "member_pay_lines", "member_dim_lines", "quiz_dim_lines",
    "answer_lines", "sale_course_lines", "cart_lines", "course_pay_lines",
)
SHARED_LOG_TABLES = (MEMBER_DIM, QUIZ_DIM)


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A raw table stored as Parquet under ``source_dir`` (one ``line`` per row)."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def read_raw_text(spark: SparkSession, path: str) -> DataFrame:
    """A JSON-lines log kept as plain text files, as a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def raw_lines(spark: SparkSession, source_dir: str, spec: LogSpec) -> DataFrame:
    """The lines of one log: the whole table, or the rows of its ``log`` in a shared table."""
    df = read_raw(spark, source_dir, spec.source)
    if spec.log is not None:
        df = df.where(df["log"] == spec.log)
    return df.select("line")
