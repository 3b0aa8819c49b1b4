"""A token tagger for house numbers and street names, trained on the address layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.addresses import HOUSE_NUMBER, tokenize_address
from lotline.functions.sql import let
from lotline.models.terms import TermClassifier, labelled_terms
from lotline.operators.frames import union_all, with_costly_column
from lotline.operators.lookup import Lookup


def _explode_words_with_context(addresses: DataFrame) -> DataFrame:
    """Explode ``words`` to one row per word, with ``context`` features for the word and its neighbours.

    Numbers and long words are reduced to their word shape. The model therefore learns the short words around a street
    name, and generalizes to unseen or misspelled streets.
    """
    shapes = r"""
        split(regexp_replace(regexp_replace(array_join(words, ' '), r'\d+', '0'), r'[^ ]{5,}', 'long'), ' ')"""
    context = """struct(
        shapes[i] AS shape, get(shapes, i - 1) AS before, get(shapes, i + 1) AS after,
        least(i, 3) AS from_start, least(size(words) - 1 - i, 3) AS from_end) AS context"""
    words = addresses.withColumn("shapes", F.expr(shapes)).selectExpr(
        "*", "posexplode(words) AS (i, word)"
    )
    return words.selectExpr("* EXCEPT (words, shapes)", context)


def _with_terms(contexts: DataFrame) -> DataFrame:
    fields = {
        name: f"context.{name}" for name in contexts.schema["context"].dataType.names
    }
    bigrams = {
        f"with_{side}": f"concat_ws(' ', context.shape, context.{side})"
        for side in ("before", "after")
    }
    return contexts.withColumn("terms", labelled_terms(**fields, **bigrams))


def fit_tagger(address_points: DataFrame) -> TermClassifier:
    """Fit a 'number'/'road'/'other' tagger on address points whose components appear in their full address."""
    complete = address_points.dropna(subset=["fulladdress", "addnum", "roadname"])
    tokenized = complete.select("addnum", "fulladdress", "roadname").withColumns(
        {"words": tokenize_address("fulladdress"), "road": tokenize_address("roadname")}
    )
    is_road_start = "transform(words, (word, i) -> i > 0 AND slice(words, i + 1, size(road)) = road)"
    road_start = f"array_position({is_road_start}, true) - 1"
    aligned = with_costly_column(tokenized, "start", F.expr(road_start)).filter(
        "start > 0"
    )
    label = f"""
        CASE WHEN i >= start AND i < start + size(road) THEN 'road'
             WHEN i < start AND word RLIKE r'\\A{HOUSE_NUMBER}\\z' AND try_cast(word AS int) = addnum THEN 'number'
             ELSE 'other' END AS label"""
    return TermClassifier.fit(
        _with_terms(
            _explode_words_with_context(aligned)
            .groupBy("context", F.expr(label))
            .count()
        )
    )


def tag_addresses(tagger: TermClassifier, addresses: DataFrame) -> DataFrame:
    """Return the first word tagged 'number' and the first span tagged 'road' for each distinct ``address``."""
    words = _explode_words_with_context(
        addresses.withColumn("words", tokenize_address("address"))
    )
    # Predict once per distinct context, since there are far fewer contexts than words.
    tags = Lookup.build(
        tagger.predict(_with_terms(words.select("context").distinct())).drop("terms"),
        "context",
    )
    is_number = f"predicted = 'number' AND word RLIKE r'\\A{HOUSE_NUMBER}\\z'"
    first_road_span = let(
        "road",
        "sort_array(collect_list(IF(predicted = 'road', struct(i, word), NULL)))",
        "array_join(filter(road, (each, n) -> each.i = road[0].i + n).word, ' ')",
    )
    return (
        union_all(addresses, tags.join(words, "inner").filter("predicted != 'other'"))
        .groupBy("address")
        .agg(
            F.expr(
                f"try_cast(min_by(word, IF({is_number}, i, NULL)) AS int) AS tagged_addnum"
            ),
            F.expr(first_road_span).alias("tagged_roadname"),
        )
        .withColumn("tagged_roadname", F.expr("nullif(tagged_roadname, '')"))
    )
