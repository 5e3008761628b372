"""Finding credentials in text, in DataFrame functions only.

A deliberately generous pattern proposes candidates. A random forest, trained on findings that people have labelled,
then removes the false positives: digests, identifiers, numbers and placeholders. The trained forest is one SQL
expression, so scanning needs neither Python nor a model object on the executors. It needs no shuffle either, which
would leave the credentials on their disks.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    avg,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    from_json,
    greatest,
    inline,
    least,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    split,
    struct,
    substr,
    transform,
    xxhash64,
)

from brandweave.llm.corpus import sample_by_hash
from brandweave.workspace import materialize

# A value assigned to a telling name, the password of a URL, or a long token with a digit or an inner capital.
TELLING_NAME = r"(?i:passw(?:or)?d|pwd|secret|token|key)"
OPERATOR = r"(?:=>|:=|[=:])"
# What leads from the name to the value. The candidate before it may have ended in the operator.
OPERATOR_AFTER_NAME_PATTERN = (
    rf"""(?<=\w)(?=["']?[ \t]*+[=:])(?<={TELLING_NAME})["']?[ \t]*+{OPERATOR}"""
)
ASSIGNMENT_PATTERN = rf"""(?:{OPERATOR_AFTER_NAME_PATTERN}|\G(?<={TELLING_NAME}{OPERATOR}))[ \t]*+["']?"""
ASSIGNED_VALUE_PATTERN = r"""(?!=)[^\s"',;]{6,}+"""
URL_PASSWORD_PATTERN = r"(?<=\w:)(?<!mailto:)[^\s:/@]{4,128}+(?=@\w)"
PADDING_PATTERN = rf"""={{1,2}}+(?!["']?\w|(?<={TELLING_NAME}=)>)"""
LONG_TOKEN_PATTERN = (
    rf"(?=[\w+/-]{{16}})(?=[A-Z]?+[a-z_+/-]*+[A-Z0-9])[\w+/-]++(?:{PADDING_PATTERN})?"
)
# A look-behind cannot span any number of blanks, so the assignment is matched too, as group 1, and cut off afterwards.
CANDIDATE_PATTERN = rf"({ASSIGNMENT_PATTERN}){ASSIGNED_VALUE_PATTERN}|(?<![\w+/-])(?:{URL_PASSWORD_PATTERN}|{LONG_TOKEN_PATTERN})"

CONTEXT_CHARACTERS, NEIGHBOURS = 48, 3
FINDING_COLUMNS = ["path", "before", "candidate", "after"]
CUE_WORDS, MIN_CUE_FINDINGS = 256, 5
# Arrays have no running sum. Cutting a text's n candidates into ever shorter runs locates them in about n^(4/3) steps.
CHUNK_SIZE_EXPONENTS = (2 / 3, 1 / 2, 0)

# Common words of English and of source code. Random keys contain few of them; names and placeholders consist of them.
DICTIONARY = """
    abstract access account action add admin and api app application auth base buffer build cache change check class
    client code com config connect content context control count create data default delete demo dev doc dummy element
    enter env error event example factory fake field file find for format from function get group handle header here
    home http image index info init input insert item key lib line list load local log main manage map message method
    model module name new node none not null number object option output page pass path placeholder process project
    provider public query read redacted remove replace request resource response result sample secret server service
    session set source src start state static status string system table test text the this time todo token type update
    user util value version view with word write your
""".split()


@dataclass(frozen=True)
class SecretModel:
    """A forest as SQL over the features, with the words that they use. All fields are plain values that fit JSON."""

    forest: str
    cues: Mapping[str, float]
    dictionary: Sequence[str]

    def score(self, findings: DataFrame) -> DataFrame:
        """Add `score`, the share of trees that take the finding for a secret. Null texts count as empty."""
        features = struct(
            *(
                value.alias(name)
                for name, value in _build_features(self.cues, self.dictionary).items()
            )
        )
        # As a generator's output, each feature is computed once however many tree nodes and later filters use it.
        described = findings.drop("score").select(
            struct("*").alias("finding"), inline(array(features))
        )
        return described.select("finding.*", expr(self.forest).alias("score"))


def scan_secrets(
    documents: DataFrame, model: SecretModel, threshold: float = 0.5
) -> DataFrame:
    """One row per candidate in each `text`, given `doc_id` and the `path` that the text came from.

    Returns `doc_id`, `path`, `start` (in code points, from 0), `length`, a masked `preview`, `score` and `is_secret`.
    The value itself is left out. Null and empty texts have no candidates, a null path has no words, and a repeated
    row's findings are repeated.
    """
    size = F.length("candidate")
    preview = concat(
        left("candidate", least(lit(4), floor(size / 8).cast("int"))), lit("...")
    )
    return model.score(find_candidates(documents)).select(
        "doc_id",
        "path",
        "start",
        size.alias("length"),
        preview.alias("preview"),
        "score",
        (col("score") >= threshold).alias("is_secret"),
    )


def find_candidates(documents: DataFrame) -> DataFrame:
    """Findings to score or to label: `doc_id`, `start`, `path`, the `candidate`, and the text `before` and `after`."""
    found = documents.filter(col("text").rlike(CANDIDATE_PATTERN)).select(
        "doc_id",
        "path",
        regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0).alias("matches"),
        regexp_extract_all("text", lit(CANDIDATE_PATTERN), 1).alias("assignments"),
        split("text", CANDIDATE_PATTERN).alias("gaps"),
    )

    def described(part: Column) -> Column:
        # Blanks that align a value must not push its name out of the context.
        assignment = regexp_replace(part["assignments"], r"[ \t]+", " ")
        return struct(
            right(concat(part["before"], assignment), lit(CONTEXT_CHARACTERS)).alias(
                "before"
            ),
            substr(part["matches"], F.length(part["assignments"]) + 1).alias(
                "candidate"
            ),
            left(part["after"], lit(CONTEXT_CHARACTERS)).alias("after"),
            (F.length(part["before"]) + F.length(part["matches"])).alias("advance"),
        )

    before, after = (F.slice("gaps", first, F.size("matches")) for first in (1, 2))
    parts = transform(
        arrays_zip(
            before.alias("before"), "assignments", "matches", after.alias("after")
        ),
        described,
    )
    runs = found.select(
        "doc_id", "path", lit(0).cast("long").alias("offset"), parts.alias("parts")
    )
    for exponent in CHUNK_SIZE_EXPONENTS:
        runs = runs.select("doc_id", "path", inline(_split_into_chunks(exponent)))
    findings = runs.select("doc_id", "path", "offset", inline("parts"))
    return findings.selectExpr(
        "doc_id", "offset + advance - length(candidate) AS start", *FINDING_COLUMNS
    )


def train_secret_model(
    findings: DataFrame,
    max_findings: int = 20_000,
    trees: int = 15,
    depth: int = 8,
    dictionary: Sequence[str] = tuple(DICTIONARY),
    seed: int = 0,
) -> SecretModel:
    """Fit the forest to at most `max_findings` findings, chosen by hash, whose `label` is 1 for a real secret.

    Findings without a label or a candidate are ignored. With no false positive to learn from, every candidate counts
    as a secret.
    """
    labelled = findings.select(*FINDING_COLUMNS, col("label").cast("int")).filter(
        "label IN (0, 1) AND candidate != ''"
    )
    labelled = materialize(labelled.withColumn("lot", xxhash64(*FINDING_COLUMNS)))
    sample = materialize(sample_by_hash(labelled, labelled.count(), max_findings))
    if sample.filter("label = 0").isEmpty():
        return SecretModel("1D", {}, list(dictionary))
    cues = _compute_cue_weights(sample)
    features = _build_features(cues, dictionary)
    rows = materialize(
        sample.select("label", *(value.alias(name) for name, value in features.items()))
    )
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        rows
    )
    forest = RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy="0.5",
        minInfoGain=0.005,
        seed=seed,
    ).fit(vectors)
    votes = [
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), list(features))
        for tree in forest.trees
    ]
    return SecretModel(f"({' + '.join(votes)}) / {len(votes)}", cues, list(dictionary))


def _split_into_chunks(exponent: float) -> Column:
    """Cut a run of n `parts` into runs of n ** `exponent`, each with the `offset` in the text at which it begins."""
    length = ceil(F.pow(F.size("parts"), exponent)).cast("int")

    def run(skipped: Column) -> Column:
        offset = aggregate(
            F.slice("parts", 1, skipped),
            "offset",
            lambda total, part: total + part["advance"],
        )
        return struct(
            offset.alias("offset"), F.slice("parts", skipped + 1, length).alias("parts")
        )

    return transform(sequence(lit(0), F.size("parts") - 1, length), run)


def _build_features(
    cues: Mapping[str, float], dictionary: Sequence[str]
) -> dict[str, Column]:
    candidate = coalesce("candidate", lit(""))
    known_words = "|".join(
        re.escape(word.lower()) for word in sorted(dictionary, key=len, reverse=True)
    )
    weight_of = from_json(lit(json.dumps(dict(cues))), "map<string, double>")

    def rate(pattern: str) -> Column:
        return regexp_count(candidate, lit(pattern)) / greatest(
            F.length(candidate), lit(1)
        )

    def evidence(cue_words: Column) -> Column:
        return aggregate(
            cue_words,
            lit(0.0),
            lambda total, word: total + coalesce(weight_of[word], lit(0.0)),
        )

    unknown_letters = F.length(regexp_replace(lower(candidate), known_words, ""))
    return {
        "length": F.length(candidate).cast("double"),
        "letter_digit_steps": rate(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_steps": rate(r"[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "symbol_steps": rate(r"[^\W_](?=[\W_])|[\W_](?=[^\W_])"),
        "digit_steps": rate(r"[0-9](?=[0-9])"),
        "capital_steps": rate(r"[A-Z](?=[A-Z])"),
        "repeat_steps": rate(r"(.)(?=\1)"),
        "dictionary_coverage": 1
        - unknown_letters / greatest(F.length(candidate), lit(1)),
        **{
            f"{side}_evidence": evidence(cue_words)
            for side, cue_words in _extract_cue_words().items()
        },
    }


def _extract_cue_words() -> dict[str, Column]:
    """The words of the path and those next to the candidate, each marked with where it stands."""

    def words(column: str) -> Column:
        return regexp_extract_all(
            coalesce(column, lit("")), lit(r"\p{Lu}?\p{Ll}+|\p{Lu}+(?!\p{Ll})"), 0
        )

    def marked(side: str, found: Column) -> Column:
        return array_distinct(
            transform(found, lambda word: concat(lit(f"{side}:"), lower(word)))
        )

    preceding = reverse(words("before"))
    sides = {
        "path": words("path"),
        "nearest": F.slice(preceding, 1, 1),
        "before": F.slice(preceding, 1, NEIGHBOURS),
        "after": F.slice(words("after"), 1, NEIGHBOURS),
    }
    return {side: marked(side, found) for side, found in sides.items()}


def _compute_cue_weights(sample: DataFrame) -> dict[str, float]:
    """How far each of the most telling words shifts the share of real secrets."""
    prior = sample.agg(avg("label")).first()[0]
    words = sample.select(
        "label", explode(concat(*_extract_cue_words().values())).alias("word")
    )
    counts = words.groupBy("word").agg(
        count("*").alias("findings"), F.sum("label").alias("secrets")
    )
    shift = (col("secrets") - prior * col("findings")) / (
        col("findings") + MIN_CUE_FINDINGS
    )
    telling = counts.filter(col("findings") >= MIN_CUE_FINDINGS).orderBy(
        (shift**2 * col("findings")).desc(), "word"
    )
    return dict(telling.select("word", shift).take(CUE_WORDS))


def _tree_to_sql(lines: Iterator[str], features: Sequence[str]) -> str:
    """Translate a tree from its description, which is "If (test)", a tree, "Else", a tree; or "Predict: label"."""
    line = next(lines).strip()
    if not (test := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)):
        return str(int(float(line.removeprefix("Predict:"))))
    low = _tree_to_sql(lines, features)
    next(lines)
    return f"if({features[int(test[1])]} <= {test[2]}D, {low}, {_tree_to_sql(lines, features)})"
