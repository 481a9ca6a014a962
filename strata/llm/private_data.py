"""Replacement of personal data by keyed surrogates, with Spark's own functions only.

Detected are e-mail addresses, phone, card, social security and bank account numbers,
IPv4 addresses, and names that follow a title; such a name is then also found where the
same text repeats it without one.  Every distinct entity of the corpus gets
one surrogate of the same kind: digits for digits in the same layout, names of the same
gender and script.  Surrogates depend on a secret key.  A surrogate that another entity
already has, or that is itself an entity of the corpus, is drawn again, so different
entities stay different, and one entity reads the same wherever it occurs.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table
from strata.session import checkpoint_dir

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[\p{L}\d][\p{L}\d-]*+(?:\.[\p{L}\d][\p{L}\d-]*+)+"
IPV4 = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
PHONE = (r"(?<![\w+])(?=\+(?:[ .()-]{0,2}\d){7})\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)"
         r"|(?<![\w(])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)")
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
CARD = r"(?<![\d.-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
ACCOUNT = r"(?<![\p{L}\d])[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?(?![\p{L}\d])"

#: Titles that announce a name, by gender.
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Mademoiselle|Señora|Sra|Señorita|Госпожа|г-жа"
MALE_TITLES = "Mr|Herrn|Herr|Monsieur|Señor|Sr|Господин|г-н"
#: Titles of women and men alike.
OTHER_TITLES = "Dr|Doctor|Doktor|Prof|Professor|Доктор|Профессор"
TITLES = rf"(?:(?:{FEMALE_TITLES}|{MALE_TITLES}|{OTHER_TITLES})\.? )++"
NAME_WORD = r"\p{Lu}\p{L}*(?:(?!['’]s(?!\p{L}))['’-]\p{L}+)*"
NAME = rf"(?<![\p{{L}}\d]){TITLES}{NAME_WORD}(?: {NAME_WORD})?"
#: Names that are a verb where a subject follows, as in "Will you come?".
VERBS = r"(?:Will|May) (?:I|you|he|she|it|we|they|the|this|that|these|those|there|my|your|his|her|its|our|their)(?!\p{L})"

#: Entities start where no letter or digit comes before.  Looking for that place and for a
#: possible first character saves trying every kind at every character.
PATTERN = (rf"(?<![\p{{L}}\d_])(?:(?=[\d+(])(?:{IPV4}|{PHONE}|{SOCIAL}|{CARD})|{EMAIL}"
           rf"|(?=[A-Z]{{2}}\d){ACCOUNT}|(?=\p{{Lu}}|г-){NAME})")

#: Syllables that made-up names consist of, by script.
SYLLABLES = {
    "Cyrillic": "ба ве ги до жу за ка ле ми но пе ра со ту фе ха ше лю ни ма".split(),
    "Greek": "βα γε δι ζο θα κε λι μο νυ πα ρε σι το φα χε".split(),
    "Latin": "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo za".split(),
}
FEMALE_ENDINGS = {"Cyrillic": "на", "Greek": "να", "Latin": "na"}
MALE_ENDINGS = {"Cyrillic": "р", "Greek": "ρος", "Latin": "r"}
#: Draws in the shape of the entity; each later one is a character longer than the one before.
SHAPED_DRAWS = 8


def find_private(text: Column) -> Column:
    """All entities of a text in order, as written; an empty array for a null text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)), F.array().cast("array<string>"))


def _gender(entity: Column) -> Column:
    """Kind of given name that the title of an entity announces."""
    return (F.when(entity.rlike(rf"(?:^| )(?:{FEMALE_TITLES})\.? "), "female")
            .when(entity.rlike(rf"(?:^| )(?:{MALE_TITLES})\.? "), "male").otherwise("given"))


def _given_names(found: Column, kind: str) -> Column:
    """Given names of this kind in the full names among the entities of a text."""
    full = F.filter(found, lambda entity: entity.rlike(rf"^{TITLES}{NAME_WORD} {NAME_WORD}$") & (_gender(entity) == kind))
    return F.array_distinct(F.transform(full, _first_name))


def _first_name(entity: Column) -> Column:
    return F.lower(F.regexp_extract(entity, rf"^{TITLES}({NAME_WORD})", 1))


def _first_kind(entity: Column) -> Column:
    """Kind of the first name after a title, given the columns ``female``, ``male`` and ``given``.

    A name that stands alone there is a given name if a full name of the same text has it
    as one, and a surname otherwise.
    """
    first, own = _first_name(entity), _gender(entity)
    return (F.when((own != "male") & F.array_contains("female", first), "female")
            .when((own != "female") & F.array_contains("male", first), "male")
            .when(F.array_contains("given", first), "given").otherwise("surname"))


def _parts(entity: Column, first_kind: Column) -> Column:
    """Split an entity into ``(kind, text)`` parts that are replaced independently.

    Parts of kind ``as_is`` stay.  A country code and a title are such parts, so the same
    number or surname is recognised with and without them.
    """
    def part(kind: str | Column, text: Column) -> Column:
        return F.struct((F.lit(kind) if isinstance(kind, str) else kind).alias("kind"), text.alias("text"))

    title = F.regexp_extract(entity, rf"^{TITLES}", 0)
    names = F.split(F.substring(entity, F.length(title) + 1, F.length(entity)), " ")
    name = F.when(F.size(names) > 1, F.array(part("as_is", title), part(first_kind, names[0]), part("as_is", F.lit(" ")),
                                             part("surname", F.element_at(names, -1)))
                  ).otherwise(F.array(part("as_is", title), part(first_kind, names[0])))
    country = F.regexp_extract(entity, r"^\+\d{1,3}(?=[ .(-])", 0)
    kind = (F.when(entity.rlike("@"), "email").when(entity.rlike(rf"^{IPV4}$"), "address")
            .when(entity.rlike(r"^\p{L}"), "account").otherwise("number"))
    rest = F.substring(entity, F.length(country) + 1, F.length(entity))
    return F.when(title != "", name).otherwise(F.array(part("as_is", country), part(kind, rest)))


def _same_entity(kind: Column, text: Column) -> Column:
    """What all spellings of one entity have in common."""
    return (F.when(kind == "number", F.regexp_replace(text, r"\D", ""))
            .when(kind == "account", F.regexp_replace(text, " ", ""))
            .when(kind == "address", text).otherwise(F.lower(text)))


def _draw(key: str, kind: Column, entity: Column, attempt: Column) -> Column:
    """Surrogate of an entity, in the common form of all spellings.

    Where its shape leaves no free surrogate, later attempts give longer ones.
    """
    extra = F.greatest(attempt - (SHAPED_DRAWS - 1), F.lit(0))
    seed = F.sha2(F.concat_ws("\n", F.lit(key), kind, entity, attempt.cast("string")), 256)

    def pick(choices: str, at: Column) -> Column:
        return F.substring(F.lit(choices), (F.pmod(F.xxhash64(seed, at), F.lit(len(choices))) + 1).cast("int"), F.lit(1))

    def shaped(character: Column, at: Column) -> Column:
        return (F.when(character.rlike(r"\d"), pick("0123456789", at))
                .when(character.rlike("[a-z]"), pick("abcdefghijklmnopqrstuvwxyz", at))
                .when(character.rlike("[A-Z]"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", at))
                .when(character.rlike(r"\p{IsCyrillic}"), pick("абвгдежзиклмнопрстуфхцчшэюя", at))
                .when(character.rlike(r"\p{L}"), pick("abcdefghijklmnopqrstuvwxyz", at)).otherwise(character))

    def same_shape(text: Column) -> Column:
        return F.array_join(F.transform(F.split(text, ""), shaped), "")

    def name(script: str) -> Column:
        syllables = F.array(*[F.lit(s) for s in SYLLABLES[script]])
        count = F.lit(3) + attempt
        stem = F.array_join(F.transform(F.sequence(F.lit(1), count), lambda at: F.element_at(
            syllables, (F.pmod(F.xxhash64(seed, at), F.lit(len(SYLLABLES[script]))) + 1).cast("int"))), "")
        return F.concat(stem, F.when(kind == "female", FEMALE_ENDINGS[script])
                        .when(kind == "male", MALE_ENDINGS[script]).otherwise(""))

    top_level = F.regexp_extract(entity, r"\.[^.]+$", 0)
    octets = F.array_join(F.transform(F.sequence(F.lit(1), extra + 4),
                                      lambda at: (F.pmod(F.xxhash64(seed, at), F.lit(254)) + 1).cast("string")), ".")
    return (F.when(kind == "email", F.concat(same_shape(F.concat(F.repeat(F.lit("a"), extra), F.substring(
                entity, F.lit(1), F.length(entity) - F.length(top_level)))), top_level))
            .when(kind == "address", octets)
            .when(kind == "number", same_shape(F.concat(entity, F.repeat(F.lit("0"), extra))))
            .when(kind == "account", F.concat(F.substring(entity, 1, 2), same_shape(F.concat(
                F.substring(entity, F.lit(3), F.length(entity)), F.repeat(F.lit("0"), extra)))))
            .when(entity.rlike(r"\p{IsCyrillic}"), name("Cyrillic"))
            .when(entity.rlike(r"\p{IsGreek}"), name("Greek")).otherwise(name("Latin")))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Give every row of ``entities(kind, entity)`` its own ``surrogate``.

    Surrogates of a kind differ from each other and from all its entities.  Rounds go on
    until no surrogate collides; later rounds only redraw those that do.  They end, because
    surrogates that keep colliding grow.
    """
    checkpoint_dir(entities.sparkSession)
    state = entities.distinct().withColumn("attempt", F.lit(0)).checkpoint()
    known = state.select("kind", F.col("entity").alias("surrogate"), F.lit(True).alias("real"))
    while True:
        drawn = state.withColumn("surrogate", _draw(key, F.col("kind"), F.col("entity"), F.col("attempt")))
        owners = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "entity"))["entity"].alias("owner"))
        checked = (drawn.join(owners, ["kind", "surrogate"]).join(known, ["kind", "surrogate"], "left")
                   .withColumn("collides", (F.col("owner") != F.col("entity")) | F.col("real").isNotNull())
                   .select("kind", "entity", "attempt", "surrogate", "collides").checkpoint())
        if checked.where("collides").isEmpty():
            return checked.select("kind", "entity", "surrogate")
        state = checked.select("kind", "entity", (F.col("attempt") + F.col("collides").cast("int")).alias("attempt"))


def _spelled(kind: Column, text: Column, surrogate: Column) -> Column:
    """Write a surrogate the way the entity was written: layout of digits, capitals.

    Digits beyond those of the entity follow at the end.
    """
    digits = F.array_join(F.transform(F.split(text, ""), lambda c, at: F.when(
        c.rlike("[A-Z0-9]"), F.substring(surrogate, F.length(F.regexp_replace(F.substring(text, F.lit(1), at + 1), r"[^A-Z0-9]", "")),
                                         F.lit(1))).otherwise(c)), "")
    rest = F.substring(surrogate, F.length(F.regexp_replace(text, "[^A-Z0-9]", "")) + 1, F.length(surrogate))
    return (F.when(kind.isin("number", "account"), F.concat(digits, rest))
            .when(kind == "address", surrogate)
            .when((text == F.upper(text)) & (F.length(text) > 1), F.upper(surrogate))
            .when(kind == "email", surrogate).otherwise(F.initcap(surrogate)))


def _untitled(names: Column) -> Column:
    """Pattern of the names in ``names(entity, surrogate)`` as capitalised words; null if there are none.

    Single letters are left out, because most of them are no names where they stand alone.
    """
    words = F.filter(names["entity"], lambda name: F.length(name) > 1)
    # In falling order, a double name comes before its first half.
    either = F.array_join(F.sort_array(words, asc=False), "|")
    return F.when(F.size(words) > 0, F.concat(F.lit(rf"(?<![\p{{L}}\d])(?=\p{{Lu}})(?!{VERBS})(?iu:"), either, F.lit(r")(?![\p{L}\d])")))


def _rename(text: Column, mentions: Column, names: Column) -> Column:
    """Replace the ``mentions`` of names in a text by the surrogates of ``names``."""
    def surrogate(mention: Column) -> Column:
        new = F.get(names["surrogate"], (F.array_position(names["entity"], F.lower(mention)) - 1).cast("int"))
        return F.coalesce(_spelled(F.lit("surname"), mention, new), mention)

    return F.array_join(F.zip_with(F.split(text, _untitled(names), -1), F.transform(mentions, surrogate),
                                   lambda kept, new: F.concat(kept, F.coalesce(new, F.lit("")))), "")


def replace_private(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace the personal data in ``text_col`` by surrogates that depend on ``key``.

    Adds ``n_private``, the number of entities replaced (a column of this name is itself
    replaced).  Texts without personal data, null and empty ones among them, stay as
    they are; all other columns are kept.  Repeated rows are treated alike.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.drop("n_private").withColumn("__found", find_private(F.col(text_col)))
    private = docs.where(F.size("__found") > 0).checkpoint()
    lists = private.select("__found").distinct().select(
        "__found", *[_given_names(F.col("__found"), kind).alias(kind) for kind in ("female", "male", "given")]).checkpoint()
    entities = lists.select("*", F.posexplode("__found").alias("at", "value")).select(
        "__found", "at", "value", _first_kind(F.col("value")).alias("first_kind"))
    parts = (entities.select("value", "first_kind").distinct()
             .select("value", "first_kind", F.posexplode(_parts(F.col("value"), F.col("first_kind"))).alias("at", "part"))
             .select("value", "first_kind", "at", "part.kind", "part.text",
                     _same_entity(F.col("part.kind"), F.col("part.text")).alias("entity"))).checkpoint()
    surrogates = assign_surrogates(parts.where("kind != 'as_is'").select("kind", "entity"), key)
    written = (parts.join(surrogates, ["kind", "entity"], "left")
               .withColumn("new", F.when(F.col("kind") == "as_is", F.col("text"))
                           .otherwise(_spelled(F.col("kind"), F.col("text"), F.col("surrogate"))))
               .groupBy("value", "first_kind").agg(
                   F.array_join(F.array_sort(F.collect_list(F.struct("at", "new")))["new"], "").alias("new"),
                   F.collect_list(F.when(F.col("kind").isin("female", "male", "given", "surname"), F.struct("entity", "surrogate"))).alias("names")))
    replacements = (entities.join(written, ["value", "first_kind"])
                    .groupBy("__found").agg(F.array_sort(F.collect_list(F.struct("at", "new", "names"))).alias("__new"))
                    .select("__found", F.col("__new.new").alias("__new"), F.array_distinct(F.flatten("__new.names")).alias("__names")))
    names = F.col("__names")
    pieces = F.transform(F.split(F.col(text_col), PATTERN, -1), lambda piece: F.struct(piece.alias("text"), F.coalesce(
        F.regexp_extract_all(piece, _untitled(names), F.lit(0)), F.array().cast("array<string>")).alias("mentions")))
    text = F.array_join(F.zip_with("__pieces", "__new", lambda piece, new: F.concat(
        F.when(F.size(piece["mentions"]) > 0, _rename(piece["text"], piece["mentions"], names)).otherwise(piece["text"]),
        F.coalesce(new, F.lit("")))), "")
    mentions = F.aggregate("__pieces", F.lit(0), lambda total, piece: total + F.size(piece["mentions"]))
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "__found"]
    changed = (private.join(replacements, "__found").withColumn("__pieces", pieces)
               .withColumn(text_col, text).select(*columns, (F.size("__found") + mentions).cast("long").alias("n_private")))
    clean = docs.where(F.size("__found") == 0).select(*columns, F.lit(0).cast("long").alias("n_private"))
    return clean.union(changed)


def surrogate_key(spark: SparkSession) -> str:
    """The session's ``spark.strata.surrogateKey``, or a new random key.

    Set it to get the same surrogates in several runs; keep it secret, because who knows
    it can test guesses about the original data.
    """
    return spark.conf.get("spark.strata.surrogateKey", None) or secrets.token_hex(32)


def documents_without_private_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with their personal data replaced by surrogates."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return replace_private(docs, surrogate_key(spark))
