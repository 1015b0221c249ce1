"""Replace personal data by keyed surrogates of the same type and form.

Every entity (an address, a number, a word of a name) gets one surrogate wherever
it occurs, so texts still agree on who is who; different entities never share
one. A surrogate is derived from a secret key, keeps the mention's punctuation and
letter case, and for names also gender and script. All steps are SQL expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlens.session import checkpoint_dir
from floodlens.sources.tables import read_table

# Forms of personal data; the first that fits a place wins. Quantifiers that end
# in + don't give back what they matched, so long texts take linear time.
FORMS = {
    "email": r"[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}+)+",
    "secret": r"(?i:password|passwd|secret|token|api[_-]?key)\s{0,3}[:=]\s{0,3}[\"']?[^\s\"',;]{6,}+|\p{XDigit}{32,}+(?!\p{Alnum})",
    "ip": r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\p{Alnum}]|\.\d)",
    "ssn": r"\d{3}-\d{2}-\d{4}(?![\p{Alnum}])",
    "card": r"(?:\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{3,4}|\d{13,19})(?![\p{Alnum}])",
    "phone": r"(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}"
             r"|(?:\+\d{1,3}[ .-]?(?:\(0\)[ .-]?)?\d|0\d)(?:[ .-]\d{2}){4}|\+\d{8,15})(?![\p{Alnum}])",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{Alnum}])",
    "name": r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Mister|Madam|Monsieur|Madame|Mme|Herrn?|Frau|Señora?|Sra?|Господин|Госпожа)\.? \p{Lu}\p{Ll}+(?:[ -]\p{Lu}\p{Ll}+)?",
}
PERSONAL = r"(?<![\p{L}\p{N}_])(?:" + "|".join(FORMS.values()) + ")"
FEMALE_TITLES = r"^(?:Mrs|Ms|Miss|Madam|Madame|Mme|Frau|Señora|Sra|Госпожа)\b"
MALE_TITLES = r"^(?:Mr|Mister|Monsieur|Herrn?|Señor|Sr|Господин)\b"

HEXADECIMAL = r"^(?:[0-9a-f]+|[0-9A-F]+)$"

# Names to choose from, by script and use. Where one is taken, two are joined.
NAMES = {
    "latin_female": "Alice Clara Diana Elena Flora Greta Helen Irene Julia Karin Laura Maria Nora Olivia Paula Rosa Sofia Teresa Vera Wanda",
    "latin_male": "Adam Bruno Carl David Eric Felix George Hugo Ivan Jonas Karl Lucas Martin Niels Oscar Paul Robert Simon Thomas Victor",
    "latin_family": "Adler Baker Castro Dumont Evans Fischer Garcia Hansen Ibsen Jansen Keller Lopez Martin Novak Olsen Perez Quinn Rossi Silva Turner",
    "cyrillic_female": "Анна Вера Галина Дарья Елена Ирина Ксения Лидия Мария Нина Ольга Полина Раиса София Тамара",
    "cyrillic_male": "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Николай Олег Павел Роман Тимур",
    "cyrillic_family": "Белов Волков Громов Зимин Карпов Ларин Маслов Носов Орлов Панин Рыбин Савин Титов Уваров Фомин",
}


def luhn_check(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def kind_of(mention: Column) -> Column:
    tests = [(kind, mention.rlike(f"^(?:{form})$")) for kind, form in FORMS.items()]
    return reduce(lambda case, t: case.when(t[1], t[0]), tests, F).otherwise("secret")


def entities_of(mention: Column, kind: Column) -> Column:
    """The parts of a mention to replace: (kind, value), equal for all spellings of
    an entity, and the `ending` its form adds. The words of a name are parts of
    their own, a lone one the family's."""
    def part(kind: Column, value: Column, ending: Column = F.lit("")) -> Column:
        return F.struct(kind.alias("kind"), value.alias("value"), ending.alias("ending"))

    words = F.slice(F.split(mention, "[ -]"), 2, 3)
    script = F.when(mention.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    # Where the title doesn't tell, the given name's ending does.
    female = mention.rlike(FEMALE_TITLES) | (~mention.rlike(MALE_TITLES) & F.get(words, F.lit(0)).rlike("[aаяe]$"))
    use = F.when(female, "_female").otherwise("_male")
    inflected = r"(?<=ов|ев|ин)а$"

    def name_part(word: Column, i: Column) -> Column:
        family = i == F.size(words) - 1
        return part(F.concat(script, F.when(family, "_family").otherwise(use)),
                    F.when(family, F.regexp_replace(word, inflected, "")).otherwise(word),
                    F.when(family & word.rlike(inflected), "а").otherwise(""))

    plain = F.upper(F.regexp_replace(mention, r"[^\p{Alnum}]", ""))
    secret = F.regexp_extract(mention, r"[^\s\"':=]+$", 0)
    return (F.when(kind == "name", F.transform(words, name_part))
            .when(kind == "email", F.array(part(kind, F.lower(mention))))
            .when(kind == "ip", F.array(part(kind, mention)))
            .when(kind == "secret", F.array(part(kind, F.when(secret.rlike(HEXADECIMAL), F.lower(secret)).otherwise(secret))))
            .otherwise(F.array(part(kind, plain))))


def surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """The keyed surrogate of an entity; another for each attempt."""
    def draw(i: Column) -> Column:
        """A number from 0 to 65535 for place i of the value."""
        block = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, value, attempt.cast("string"), F.floor(i / 16).cast("string")), 256)
        return F.conv(F.substring(block, (i % 16 * 4 + 1).cast("int"), F.lit(4)), 16, 10).cast("int")

    def pick(letters: str, i: Column) -> Column:
        return F.substring(F.lit(letters), (draw(i) % len(letters) + 1).cast("int"), F.lit(1))

    def scrambled(text: Column, keep: Column | int = 0) -> Column:
        """Digits for digits and letters for letters, after the first `keep`."""
        return F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(i < keep, c)
                            .when(c.rlike("[0-9]"), pick("0123456789", i))
                            .when(text.rlike(HEXADECIMAL), pick("abcdef", i))
                            .when(c.rlike(r"\p{Lu}"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", i))
                            .when(c.rlike(r"\p{L}"), pick("abcdefghijklmnopqrstuvwxyz", i)).otherwise(c)), "")

    digits = scrambled(value)
    stem = F.substring(digits, F.lit(1), F.length(digits) - 1)
    checked = F.concat(stem, F.element_at(F.filter(F.split(F.lit("0123456789"), ""), lambda d: luhn_check(F.concat(stem, d))), 1))
    names = F.map_from_arrays(F.array(*map(F.lit, NAMES)), F.array(*(F.split(F.lit(n), " ") for n in NAMES.values())))[kind]
    name = F.array_join(F.transform(F.sequence(F.lit(0), attempt), lambda i: F.element_at(names, draw(i) % F.size(names) + 1)), "-")
    domain = F.substring(F.sha2(F.concat(F.lit(key), F.substring_index(value, "@", -1)), 256), 1, 6)
    return (F.when(kind.rlike("_"), name)
            .when(kind == "email", F.concat(scrambled(F.substring_index(value, "@", 1)), F.when(attempt > 0, attempt.cast("string")).otherwise(""),
                                            F.lit("@mail-"), domain, F.lit(".example")))
            .when(kind == "ip", F.array_join(F.transform(F.array(*map(F.lit, range(4))), lambda i: (draw(i) % 254 + 1).cast("string")), "."))
            .when((kind == "card") & luhn_check(value), checked)
            .when(kind == "iban", scrambled(value, 2)).when(kind == "phone", scrambled(value, 1))
            .otherwise(digits))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Give each distinct (kind, value) a surrogate that no other entity of its kind
    has, neither as surrogate nor as real value. Those that clash try again; the
    ones settled first keep theirs."""
    checkpoint_dir(entities.sparkSession)
    real = entities.select("kind", F.col("value").alias("surrogate"), F.lit(-1).alias("attempt"), F.lit("").alias("value"))
    tried = entities.select("kind", "value", F.lit(0).alias("attempt"))
    while True:
        made = tried.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), F.col("attempt"), key)).checkpoint()
        owner = made.unionByName(real).groupBy("kind", "surrogate").agg(
            F.min(F.struct("attempt", "value")).alias("owner"), F.count(F.lit(1)).alias("n")).where("n > 1")
        clash = F.col("owner").isNotNull() & (F.col("owner") != F.struct("attempt", "value"))
        again = made.join(owner, ["kind", "surrogate"], "left").withColumn("clash", clash)
        if again.where("clash").isEmpty():
            return made.select("kind", "value", "surrogate")
        tried = again.select("kind", "value", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))


def in_form(mention: Column, value: Column) -> Column:
    """`value` with the punctuation of `mention` between its letters and digits."""
    plain = r"\p{Alnum}"
    return F.array_join(F.transform(F.split(mention, ""), lambda c, i: F.when(
        c.rlike(plain), F.substring(value, F.length(F.regexp_replace(F.substring(mention, F.lit(1), i), f"[^{plain}]", "")) + 1, F.lit(1))
    ).otherwise(c)), "")


def replacements(mentions: DataFrame, key: str) -> DataFrame:
    """For each distinct `mention`, the text to put in its place."""
    kind = kind_of(F.col("mention"))
    parts = mentions.withColumn("form", kind).select(
        "mention", "form", F.posexplode(entities_of(F.col("mention"), F.col("form")))).select("mention", "form", "pos", "col.*")
    known = assign_surrogates(parts.select("kind", "value").distinct(), key)
    found = parts.join(known, ["kind", "value"]).groupBy("mention", "form").agg(
        F.array_sort(F.collect_list(F.struct("pos", F.concat("surrogate", "ending").alias("new"), "value"))).alias("parts"))
    first = F.col("parts")[0]
    mention = F.col("mention")
    led = F.substring(mention, F.lit(1), F.length(mention) - F.length(first["value"]))
    own = F.substring(mention, F.length(led) + 1, F.length(mention))
    cased = F.when(own.rlike(r"\p{Ll}") | (own == first["value"]), first["new"]).otherwise(F.upper(first["new"]))
    named = F.concat(F.substring_index(mention, " ", 1), F.lit(" "), F.array_join(F.col("parts")["new"], " "))
    new = (F.when(F.col("form") == "name", named).when(F.col("form").isin("email", "secret"), F.concat(led, cased))
           .when(F.col("form") == "ip", first["new"]).otherwise(in_form(mention, first["new"])))
    return found.select("mention", new.alias("new"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """The documents with every mention of personal data in `text` replaced, and
    their other columns as they are.

    The same `key` gives the same surrogates if no two entities clash. Null and
    empty texts stay. Equal texts are worked on once, and only texts with mentions
    are taken apart.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.struct(*docs.columns).alias("row")
    keyed = docs.select(text, F.sha2("text", 256).alias("digest"))
    found = docs.select("text").select(F.sha2("text", 256).alias("digest"), F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0)).alias("mentions"))
    found = found.where(F.size("mentions") > 0).dropDuplicates(["digest"]).checkpoint()
    placed = found.select("digest", F.posexplode("mentions").alias("place", "mention"))
    # Written before each join, so that Spark can split a mention or text that very many documents share.
    new = replacements(placed.select("mention").distinct(), key).checkpoint()
    lists = placed.join(new, "mention").groupBy("digest").agg(
        F.array_sort(F.collect_list(F.struct("place", "new")))["new"].alias("new")).checkpoint()
    gaps = F.split("row.text", PERSONAL, -1)
    changed = F.array_join(F.transform(gaps, lambda gap, i: F.concat(gap, F.coalesce(F.get("new", i), F.lit("")))), "")
    return keyed.join(lists, "digest", "left").select(*(
        (F.when(F.col("new").isNull(), F.col("row.text")).otherwise(changed) if c == "text" else F.col("row")[c]).alias(c)
        for c in docs.columns))


def surrogate_documents(spark: SparkSession, data_dir: str, key: str = "documents") -> DataFrame:
    """Every document's text with its personal data replaced."""
    return replace_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"), key)
