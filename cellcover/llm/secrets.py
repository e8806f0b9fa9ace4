"""Find credentials in text, and tell them from what only looks like one.

A pattern proposes long mixed strings, values assigned to the name of a
password, secret, token or key, and passwords in URLs; a random forest then
removes the false ones by length, changes between kinds of characters, how much
of the string common words cover, whether it stands in a path, and the words
around it. All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcover.llm.staging import read_table

#: What names a credential, up to the value assigned to it. Each look behind is bounded.
NAMED = r"(?i:passw|passphrase|pwd|secret|token|credential|key)[\w.-]{0,20}[\"'`]?\s{0,2}(?:=>|:=|[:=])\s{0,2}"
#: A value in quotes, one without, and a password in a URL; of 4 characters at least.
ASSIGNED = "|".join([
    *[rf"(?<={q})(?<=[:=>]\s{{0,2}}{q})(?<={NAMED}{q})[^{q}\n]{{4,}}+(?={q})" for q in "\"'`"],
    rf"(?<=[:=>\s])(?<=[:=>]\s{{0,2}})(?<={NAMED})[^\s\"'`,;<>()\[\]]{{4,}}+"])
IN_URL = r"(?<=:)(?<=://[^\s/:@]{0,250}:)[^\s/@\"'<>]{4,}+(?=@)"
#: A run of at least 16 characters with a letter and a digit.
LONG = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{16,}+={0,2}"
CANDIDATE = f"{IN_URL}|{ASSIGNED}|{LONG}"
AROUND = 40
#: Words that identifiers, file names and placeholders are made of.
WORDS = """
    account address admin angular assets backup build button cache change channel class client cloud code color
    commit common component config content control count create current customer data date default delete demo
    detail device document domain download dummy email error event example export field file filter final folder
    font form format frame global group handler header height here image import index info input insert install
    item large latest layout level library light limit list local login main manager master media member menu
    message method model module month name network number object option order output package page param parent
    path person photo placeholder plugin point post preview price private process product profile project public
    query record release report request resource response result sample screen script search section select
    server service session setting shared simple size small source start state static status storage string style
    submit summary support system table target template test text theme thumb time title total type update upload
    user value version video view visible widget width window your
""".split()
SECRET_NEAR = r"(?i)token|secret|passw|pwd|api.?key|access.?key|private.?key|auth|bearer|credential"
PLACEHOLDER = r"(?i)your|example|placeholder|change.?me|dummy|redacted|[<{$%]\{?[a-z_]+[>}%]|\*{3}|x{4}|environ|getenv|^(null|none|true|false|string|required|optional|undefined)$"
HASH_NEAR = r"(?i)sha-?\d|md5|commit|checksum|digest|revision|hash|etag|uuid|guid|build|\bid\b"


def candidates(documents: DataFrame) -> DataFrame:
    """doc_id, value, before and after: each candidate with the text around it."""
    found = documents.select(
        "doc_id", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("_values"), "text",
    ).where(F.size("_values") > 0).withColumn("_between", F.split("text", CANDIDATE, -1))
    return found.select("doc_id", "_between", F.posexplode("_values").alias("_i", "value")).select(
        "doc_id", "value", F.right(F.col("_between")[F.col("_i")], F.lit(AROUND)).alias("before"),
        F.left(F.col("_between")[F.col("_i") + 1], F.lit(AROUND)).alias("after"))


def with_features(findings: DataFrame) -> DataFrame:
    """Add the forest's inputs to rows with value, before and after."""
    value, length = F.col("value"), F.length("value")

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    uncovered = F.length(F.regexp_replace(F.lower(value), "|".join(sorted(WORDS, key=len, reverse=True)), ""))
    inputs = {
        "length": length.cast("double"),
        "digit_changes": share("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]"),
        "case_changes": share("(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]"),
        "symbols": share("[+/_-]"),
        "dictionary": 1 - uncovered / length,
        "path": (F.col("before").rlike(r"(://|[./\\])\S*$") | F.col("after").rlike(r"^\.[a-z]{2,4}\b") | value.rlike("/.*/.*/")).cast("double"),
        "secret_near": F.col("before").rlike(SECRET_NEAR).cast("double"),
        "hash_near": F.col("before").rlike(HASH_NEAR).cast("double"),
        "password_named": F.col("before").rlike(r"""(?i)(passw|passphrase|pwd|secret)[\w.-]{0,20}["'`]?\s*[:=]>?=?\s*["'`]?$""").cast("double"),
        "quoted": F.col("before").rlike("""["'`]$""").cast("double"),
        "in_url": (F.col("before").rlike(r"://[^\s/:@]*:$") & F.col("after").startswith("@")).cast("double"),
        "placeholder": value.rlike(PLACEHOLDER).cast("double"),
        "in_prose": (value.rlike("^[A-Za-z]+$") & ~F.col("before").rlike("""["'`]$""") & F.col("after").rlike("^[.,]? [a-z]")).cast("double"),
        "called": F.col("after").rlike(r"^[(\[]").cast("double"),
        "kinds": sum(value.rlike(x).cast("double") for x in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]")),
        "assigned": F.col("before").rlike(r"""[=:]\s*["'`]?$""").cast("double"),
    }
    return VectorAssembler(inputCols=list(inputs), outputCol="features").transform(findings.withColumns(inputs)).drop(*inputs)


def labelled_findings(spark: SparkSession, per_kind: int = 150) -> DataFrame:
    """Made-up findings of known kind: credentials (1) and look-alikes (0)."""
    digits = F.sha2(F.concat_ws("-", F.lit("finding"), "kind", "id"), 512)
    letters = F.regexp_replace(F.base64(F.unhex(digits)), "[+/=]", "x")
    word = [F.element_at(F.array(*map(F.lit, WORDS)), (F.pmod(F.xxhash64("kind", "id", F.lit(i)), F.lit(len(WORDS))) + 1).cast("int")) for i in range(4)]
    number = F.pmod(F.xxhash64("id", "kind"), F.lit(1000)).cast("string")
    uuid = F.concat_ws("-", *[F.substring(digits, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    name = F.concat_ws("_", *word, number)
    mixed = F.translate(F.left(letters, F.lit(14)), "abcdefghABCDEFGH", "!$#%&*^?!$#%&*^?")
    plain = F.translate(F.left(letters, F.lit(20)), "0123456789", "ghijKLMNop")
    common = F.concat(F.initcap(word[0]), number, F.lit("!"))
    kinds = [
        (1, 'token = "', F.left(digits, F.lit(40)), '" and'), (1, "api_key: ", F.left(letters, F.lit(32)), "\n"),
        (1, "SECRET_ACCESS_KEY=", F.left(letters, F.lit(40)), "\n"), (1, "password = '", F.left(letters, F.lit(18)), "';"),
        (1, "Authorization: Bearer ", F.left(letters, F.lit(64)), " "), (1, "the access token ", F.left(digits, F.lit(32)), " was"),
        (1, "client_secret: ", uuid, "\n"), (1, "clone with ", F.concat(F.lit("key_"), F.left(letters, F.lit(36))), " "),
        (1, 'password = "', common, '"'), (1, "password: ", F.concat(word[1], number), "\n"), (1, "DB_PASSWORD=", mixed, "\n"),
        (1, 'password = "', mixed, '"'), (1, 'secret = "', plain, '"'), (1, "pwd = '", word[0], "'"), (1, 'passphrase = "', F.concat_ws(" ", *word), '"'),
        (1, "postgres://app:", F.left(letters, F.lit(9)), "@db/prod"), (1, "mysql://root:", word[2], "@localhost"),
        (0, "the password: ", word[0], " and"), (0, "Your password: ", F.lower(F.left(plain, F.lit(6))), " keep it"), (0, "password = ", F.concat(F.lit("get"), F.initcap(word[0]), F.initcap(word[1])), "()"),
        (0, 'password = "', F.concat(F.lit("your_"), word[0]), '"'), (0, "password=", F.concat(F.lit("${"), F.upper(word[0]), F.lit("}")), "\n"),
        (0, "The key: ", word[1], " is"), (0, 'key = "', F.concat_ws("_", word[0], word[1]), '"'), (0, "token: ", word[2], "\n"),
        (0, "fixed in commit ", F.left(digits, F.lit(40)), " by"), (0, "md5 checksum: ", F.left(digits, F.lit(32)), "\n"),
        (0, "uuid: ", uuid, ","), (0, "see https://example.com/img/", F.left(digits, F.lit(24)), ".png"),
        (0, 'token = "', F.concat(F.lit("your_token_here_"), number), '"'), (0, "call the ", name, " method"),
        (0, "secret_name = ", name, "\n"), (0, "in ", F.concat_ws("/", *word, number), " there"),
        (0, "sha256 = ", F.left(digits, F.lit(64)), "\n"), (0, "of the ", F.concat(*word, number), " and"),
    ]
    pick = lambda i: F.element_at(F.array(*[k[i] if i == 2 else F.lit(k[i]) for k in kinds]), F.col("kind") + 1)
    rows = spark.range(per_kind * len(kinds), numPartitions=1).select((F.col("id") % len(kinds)).cast("int").alias("kind"), "id")
    return rows.select(pick(0).cast("double").alias("label"), pick(1).alias("before"), pick(2).alias("value"), pick(3).alias("after"))


def train(findings: DataFrame, trees: int = 20, depth: int = 6) -> RandomForestClassificationModel:
    """Fit the forest on findings with value, before, after and label 0 or 1."""
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1).fit(with_features(findings))


def secrets(documents: DataFrame, model: RandomForestClassificationModel, at_least: float = 0.5) -> DataFrame:
    """doc_id, value, before, after and probability of each credential found.

    A text with several has a row for each; null and empty texts have none.
    Only doc_id and text are read.
    """
    scored = model.transform(with_features(candidates(documents)))
    return scored.select("doc_id", "value", "before", "after", vector_to_array("probability")[1].alias("probability")).where(
        F.col("probability") >= at_least)


def redact(documents: DataFrame, model: RandomForestClassificationModel, mark: str = "[secret]") -> DataFrame:
    """The documents, all rows and columns, with credentials replaced.

    What is found in a text is replaced where a credential may stand; strings
    of 8 characters and more with a digit, which are no words, everywhere in it.
    """
    texts = documents.select(F.xxhash64("text").alias("doc_id"), "text")
    found = secrets(texts, model).groupBy(F.col("doc_id").alias("_text")).agg(
        F.reverse(F.array_sort(F.transform(F.collect_set("value"), lambda v: F.struct(F.length(v).alias("n"), v.alias("v"))))).alias("_found"))
    parts = F.zip_with(
        F.split("text", CANDIDATE, -1), F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)),
        lambda between, v: F.concat(between, F.when(v.isNull(), "").when(F.array_contains(F.col("_found.v"), v), mark).otherwise(v)))
    clear = F.filter("_found", lambda x: (x["n"] >= 8) & x["v"].rlike("[0-9]"))
    hidden = F.aggregate(clear, F.array_join(parts, ""), lambda text, x: F.replace(text, x["v"], F.lit(mark)))
    joined = documents.join(found, F.xxhash64(documents["text"]) == found["_text"], "left")
    return joined.withColumn("text", F.when(F.col("_found").isNull(), F.col("text")).otherwise(hidden)).select(*documents.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every credential in the documents."""
    return secrets(read_table(spark, folder, "documents"), train(labelled_findings(spark)))
