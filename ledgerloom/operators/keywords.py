"""Extract searchable keywords from an annotator's entities and part-of-speech tags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from ledgerloom.conventions import UPLOAD_KEY
from ledgerloom.functions.characters import trim_space
from ledgerloom.functions.columns import (
    constant_map,
    deduplicate_by_field,
    null_to_empty_array,
)
from ledgerloom.operators.lexicon import get_stopwords, with_lookup
from ledgerloom.operators.noise import (
    noise_reason,
    noise_words,
    norm_of,
    with_noise_reason,
    count_words,
)

KEYWORD_GROUPS = ["entities", "locations", "dates", "numbers", "keywords"]

# Keyword group and score for each entity label and each part-of-speech tag that yields keywords.
ENTITY_SCORES = {
    "ORG": ("entities", 0.9),
    "PERSON": ("entities", 0.9),
    "PRODUCT": ("entities", 0.9),
    "GPE": ("locations", 0.85),
    "DATE": ("dates", 0.8),
    "MONEY": ("numbers", 0.7),
    "CARDINAL": ("numbers", 0.6),
}
OTHER_ENTITY_SCORE = ("entities", 0.5)
FILE_ENTITY_SCORE = ("entities", 0.9)
TAG_SCORES = {
    "PROPN": ("keywords", 0.7),
    "NOUN": ("keywords", 0.6),
    "NUM": ("numbers", 0.5),
}


def with_keyword_metadata(
    chunks: DataFrame, keys: Sequence[str], lexicon: DataFrame
) -> DataFrame:
    """Add ``indexed_metadata`` with each chunk's keywords by group, combined, and ranked by score.

    Candidates are deduplicated by normalized form, keeping the first occurrence (entities precede
    tagged tokens), and noise is then filtered out. All of this happens within the chunk's row.
    """
    valid_candidates = col("_kept")

    def normalize_candidate(candidate: Column, position: Column) -> Column:
        return struct(
            norm_of(candidate["keyword"]).alias("norm"),
            position.alias("place"),
            *(candidate[name].alias(name) for name in ("keyword", "rating")),
        )

    candidates = transform(
        concat(_entity_candidates(), _token_candidates()), normalize_candidate
    )
    df = chunks.withColumn("_firsts", deduplicate_by_field(candidates, "norm"))
    df, is_stopword = with_lookup(
        df, keys, col("_firsts.norm"), get_stopwords(lexicon), "is_stopword"
    )

    def is_valid(candidate: Column) -> Column:
        return noise_reason(candidate["norm"], is_stopword(candidate["norm"])).isNull()

    def get_group_keywords(group: str) -> Column:
        members = F.filter(
            valid_candidates,
            lambda candidate: candidate["rating"]["keyword_group"] == group,
        )
        return sort_array(members["keyword"]).alias(group)

    def with_sort_key(candidate: Column) -> Column:
        score = candidate["rating"]["score"]
        pair = struct(candidate["keyword"].alias("keyword"), score.alias("score"))
        return struct(-score, candidate["place"], pair.alias("pair"))

    metadata = struct(
        *map(get_group_keywords, KEYWORD_GROUPS),
        sort_array(valid_candidates["keyword"]).alias("all_terms"),
        sort_array(transform(valid_candidates, with_sort_key))["pair"].alias(
            "ranked_keywords"
        ),
    )
    return df.withColumn("_kept", F.filter("_firsts", is_valid)).select(
        *chunks.columns, metadata.alias("indexed_metadata")
    )


def file_keywords(chunks: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return one row per file and keyword, also treating the file's most frequent words as noise.

    Candidates are the normalized entities from all chunks, followed by the tagged tokens from the
    first chunk only.
    """
    entity_candidates = chunks.select(
        *UPLOAD_KEY, explode(transform("entities.text", norm_of)).alias("norm")
    ).select(
        *UPLOAD_KEY,
        "norm",
        lit(-1).alias("place"),
        _candidate(col("norm"), _group_score_struct(*FILE_ENTITY_SCORE)).alias(
            "candidate"
        ),
    )
    first_chunks = chunks.groupBy(*UPLOAD_KEY).agg(
        F.min(struct("batch_id", "chunk_id"))["chunk_id"].alias("chunk_id")
    )
    token_candidates = (
        chunks.join(first_chunks.select("chunk_id"), "chunk_id", "left_semi")
        .select(
            *UPLOAD_KEY, posexplode(_token_candidates()).alias("place", "candidate")
        )
        .withColumn("norm", norm_of(col("candidate.keyword")))
    )
    # A frequent word sorts before all candidates with the same norm, which suppresses the keyword.
    frequent_words = noise_words(count_words(chunks, UPLOAD_KEY), UPLOAD_KEY).select(
        *UPLOAD_KEY, explode("noise_words").alias("norm"), lit(-2).alias("place")
    )
    deduplicated = (
        entity_candidates.unionByName(token_candidates)
        .unionByName(frequent_words, allowMissingColumns=True)
        .groupBy("norm", *UPLOAD_KEY)
        .agg(min_by("candidate", "place").alias("candidate"))
        .where(col("candidate.keyword").isNotNull())
    )
    return (
        with_noise_reason(deduplicated, lexicon)
        .where(col("noise_reason").isNull())
        .select(*UPLOAD_KEY, "candidate.keyword", "candidate.rating.*")
    )


def _entity_candidates() -> Column:
    ratings = _group_score_map(ENTITY_SCORES)
    default_rating = _group_score_struct(*OTHER_ENTITY_SCORE)
    return null_to_empty_array(
        transform(
            "entities",
            lambda entity: _candidate(
                trim_space(entity["text"]),
                coalesce(ratings[entity["label"]], default_rating),
            ),
        )
    )


def _token_candidates() -> Column:
    ratings = _group_score_map(TAG_SCORES)

    def to_candidate(token: Column) -> Column:
        rating = ratings[upper(token["pos"])]
        return when(rating.isNotNull(), _candidate(trim_space(token["word"]), rating))

    return null_to_empty_array(array_compact(transform("tokens", to_candidate)))


def _candidate(keyword: Column, rating: Column) -> Column:
    return struct(keyword.alias("keyword"), rating.alias("rating"))


def _group_score_struct(group: str, score: float) -> Column:
    return struct(lit(group).alias("keyword_group"), lit(score).alias("score"))


def _group_score_map(scores: Mapping[str, tuple[str, float]]) -> Column:
    return constant_map(
        {
            name: {"keyword_group": group, "score": score}
            for name, (group, score) in scores.items()
        },
        "struct<keyword_group: string, score: double>",
    )
