"""Person name detection in capitalised phrases, using local context and corpus statistics.

A title or a common given name is conclusive. Other phrases are classified by corpus usage: a word
is *ordinary* if it appears in lowercase at least as often as in such phrases, or if those phrases
mostly follow words like "in" and "the" or precede words like "Street". A name starts at two
consecutive non-ordinary words, or at one that starts a name next to a title or a cue like "said"
anywhere in the corpus.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermesh.llm import name_patterns as patterns
from ordermesh.operators.joins import join_aggregate
from ordermesh.sources.scratch import Scratch


def lemma(word: Column) -> Column:
    """Normalise a name by lowercasing it and stripping any Russian case ending."""
    return F.regexp_replace(F.lower(word), patterns.CASE_ENDING, "")


def inflect(stem: Column, mention: Column, style: Column) -> Column:
    """Inflect a surrogate's ``lemma`` to match a mention's grammatical case and capitalisation."""
    ending = F.regexp_extract(F.lower(mention), patterns.CASE_ENDING, 0)
    is_female = style.endswith("female")
    is_family = style.startswith("family")
    regular_ending = (
        F.when(~stem.rlike(r"\p{IsCyrillic}$"), "")
        .when(ending.rlike("([ая]|ого)$"), "а")
        .when(ending.rlike("[ую]$"), "у")
        .when(ending.rlike("е$"), "е")
        .when(ending.rlike("[иы]$"), "ы")
        .when(ending.rlike("м$"), F.when(is_family, "ым").otherwise("ом"))
        .when(is_female & ending.rlike("[ео]й$"), "ой")
        .when(is_female & ~F.lower(mention).rlike("([её]в|ов|ин|й)$"), "а")
        .otherwise("")
    )
    name = F.concat(stem, regular_ending)
    return F.when(_is_all_caps(mention), F.upper(name)).otherwise(F.initcap(name))


def extract_name_words(
    matches: DataFrame, texts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the ``value``, role and gender of each word in a person's name, per ``digest``.

    Args:
        matches: each text's ``digest``, with its ``NAME_IN_CONTEXT`` matches as ``phrases``.
        texts: the ``text`` of every document; read only if there is at least one phrase.
    """
    phrase, lead, trail = (F.col(name) for name in ("phrase", "lead", "trail"))
    mentions = matches.select(
        "digest", F.explode(F.array_distinct("phrases")).alias("phrase")
    )
    mentions = mentions.withColumn("phrase_id", F.unhex(F.sha2(phrase, 256)))
    capture_groups = {
        name: F.regexp_extract(phrase, patterns.NAME_IN_CONTEXT, index)
        for index, name in enumerate(["lead", "title", "body", "trail"], 1)
    }
    words = scratch.keep(
        mentions.groupBy("phrase_id", "phrase")
        .agg(F.count("*").alias("uses"))
        .withColumns(capture_groups)
        .select(
            "phrase_id",
            "uses",
            "title",
            F.col("body").contains(",").alias("inverted"),
            (
                _in_word_list(lead, patterns.PERSON_CUES)
                | _in_word_list(trail, patterns.SPEECH_VERBS)
            ).alias("cued"),
            (
                _in_word_list(lead, patterns.NON_PERSON_CUES)
                | _in_word_list(trail, patterns.NON_PERSON_NOUNS)
            ).alias("of_thing"),
            F.regexp_extract_all("body", F.lit(patterns.WHOLE_WORD), 0).alias("words"),
        )
        .select("*", F.posexplode("words").alias("place", "word"))
        .drop("words")
        .withColumn("lowered", F.lower("word"))
    )
    tagged = join_aggregate(words, _usage(words, texts), "lowered")
    return (
        join_aggregate(
            mentions.drop("phrase"),
            _infer_name_styles(_filter_name_words(tagged)),
            "phrase_id",
        )
        .groupBy("digest", "value")
        .agg(F.min("style").alias("style"))
    )


def _usage(words: DataFrame, texts: DataFrame) -> DataFrame:
    """Compute the ``ordinary`` and ``introduced`` flags for each ``lowered`` word in the phrases.

    Lowercase and capitalised uses are counted in one aggregation, so each task shuffles only one
    row for a frequent word.
    """
    lowercase_words = F.regexp_extract_all("text", F.lit(patterns.LOWER_CASE_WORD), 0)
    corpus = texts.limit(0) if words.isEmpty() else texts
    corpus = corpus.select(
        F.explode(F.array_distinct(lowercase_words)).alias("lowered")
    )

    uses = F.col("uses")
    has_person_cue = (F.col("title") != "") | F.col("cued")
    n_capitalised = F.sum(uses)
    n_non_person = F.sum(F.when(F.col("of_thing") & ~has_person_cue, uses).otherwise(0))
    is_ordinary = (F.count_if(uses.isNull()) >= n_capitalised) | (
        2 * n_non_person > n_capitalised
    )
    return (
        words.unionByName(corpus, allowMissingColumns=True)
        .groupBy("lowered")
        .agg(
            is_ordinary.alias("ordinary"),
            F.bool_or(has_person_cue & (F.col("place") == 0)).alias("introduced"),
        )
        .dropna(subset="ordinary")
    )


def _filter_name_words(words: DataFrame) -> DataFrame:
    """Keep each phrase's words from the first one that can start a name onwards.

    All-caps text does not show where a name ends, so after the first two words an ordinary
    all-caps word ends the name.
    """
    word = F.col("word")
    position = F.col("place")
    is_ordinary = F.col("ordinary")
    phrase_window = Window.partitionBy("phrase_id").orderBy("place")
    next_word_differs = F.lead(word).over(phrase_window) != word
    is_rare_pair = ~F.lead(is_ordinary).over(phrase_window) & ~_is_all_caps(word)
    starts_name = (
        (position == 0) & (F.col("title") != "")
        | next_word_differs & _lookup_gender(word).isNotNull()
        | next_word_differs
        & ~is_ordinary
        & (F.expr("introduced OR inverted") | is_rare_pair)
    )
    start_position = F.min(F.when(F.col("opens"), position)).over(phrase_window)
    ends_name = _is_all_caps(word) & is_ordinary & (position > F.col("start") + 1)
    return (
        words.withColumn("opens", starts_name)
        .withColumn("start", start_position)
        .filter("start IS NOT NULL")
        .withColumn("closed", F.bool_or(ends_name).over(phrase_window))
        .filter("NOT closed")
    )


def _infer_name_styles(name_words: DataFrame) -> DataFrame:
    """Return ``phrase_id``, ``value`` and ``style`` (role and gender) for each word in a name."""
    word = F.col("word")
    spoken_order = F.when(F.col("inverted"), -F.col("place")).otherwise(F.col("place"))
    name_window = Window.partitionBy("phrase_id").orderBy(spoken_order)
    name_words = name_words.withColumns(
        {
            "first_word": F.first(word).over(name_window),
            "is_first": F.lag(word).over(name_window).isNull(),
            "is_last": F.lead(word).over(name_window).isNull(),
        }
    )
    first_word, is_first, is_last = map(F.col, ("first_word", "is_first", "is_last"))
    is_given = F.when(is_first != is_last, is_first).otherwise(
        _lookup_gender(word).isNotNull()
    )
    gender_by_title = [
        F.when(_in_word_list(F.regexp_extract("title", "[^. ]*", 0), titles), gender)
        for gender, titles in patterns.TITLES.items()
        if gender
    ]
    gender_by_ending = F.when(
        F.lower(first_word).rlike("[aаяαη]$"), "female"
    ).otherwise("male")
    gender = F.coalesce(*gender_by_title, _lookup_gender(first_word), gender_by_ending)
    style = F.concat_ws(" ", F.when(is_given, "given").otherwise("family"), gender)
    return name_words.select(
        "phrase_id", lemma(word).alias("value"), style.alias("style")
    )


def _lookup_gender(word: Column) -> Column:
    lemmas = patterns.GIVEN_LEMMAS.items()
    return F.coalesce(
        *(F.when(lemma(word).isin(names), gender) for gender, names in lemmas)
    )


def _in_word_list(word: Column, word_list: str) -> Column:
    return F.lower(word).isin(word_list.lower().split())


def _is_all_caps(word: Column) -> Column:
    return ~word.rlike(r"\p{Ll}")
