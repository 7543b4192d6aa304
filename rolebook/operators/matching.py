"""Person rows that likely denote the same human, grouped for merging.

Persons are linked through normalized match keys: the email without case and
outer spaces; the name (case, spacing and outer spaces ignored) with the
whole phone number; and the name with the normalized address.  Persons
sharing any key belong to one group, and groups are closed transitively.

Among persons who share a phone number or an address, names may also differ by typing
errors: they match if they are equal after leaving out at most one letter of the first
name and one of the rest, so every slip of one letter is found, and two swapped letters
are too.  ``A. Bee`` matches ``Ann Bee`` there if no other first name fits.

Phone numbers are compared without the prefix that dials abroad (00, 011 or +), a
trunk 0, and the leading 1 of North American numbers.  Other country codes count, so
a number written without its country equals only North American and other such ones.

No pair of persons is ever listed.  Last names are sent once for each letter left out, to where
all rows of that place and shortened last name meet.  First names are shortened there, and only
if several persons meet, so the many combinations of both never travel.  Groups are found by min-label
propagation over the graph of persons and keys: each round, every key takes
the smallest label among its persons and every person the smallest label
among its keys.  Both steps are aggregations, map-side combined, so a key
shared by a very large number of rows costs one partial minimum per task.
Rounds continue until no label changes; each round is written and read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rolebook.sources.store import cut_lineage
from rolebook.sources.tables import Tables


def _norm_text(c: str) -> Column:
    return F.lower(F.trim(F.regexp_replace(F.col(c), r"\s+", " ")))


#: What may be dialled before a number, or left out, without reaching another phone.
_DIALLED_BEFORE = r"^(?:00(?=[0-9]{8})|011(?=[0-9]{10}))?(?:[01](?=[0-9]{10}))?"


def match_keys(person: DataFrame) -> DataFrame:
    """``person_id, kind, key`` for every match key of every person row."""
    name = _norm_text("name")
    digits = F.regexp_replace(F.col("phone"), r"\(0\)|[^0-9]", "")
    phone = F.when(F.length(digits) >= 7, F.regexp_replace(digits, _DIALLED_BEFORE, ""))
    address = _norm_text("address")
    email = F.lower(F.trim(F.col("email")))
    keys = F.array(
        F.struct(F.lit("email").alias("kind"), F.when(email.contains("@"), email).alias("key")),
        F.struct(F.lit("name_phone").alias("kind"), F.when((name != "") & phone.isNotNull(), F.concat_ws("|", name, phone)).alias("key")),
        F.struct(F.lit("name_address").alias("kind"), F.when((name != "") & (address != ""), F.concat_ws("|", name, address)).alias("key")),
    )
    return (
        person.select("person_id", F.explode(keys).alias("k"))
        .select("person_id", "k.kind", "k.key")
        .where(F.col("key").isNotNull())
    )


def _named(person: DataFrame) -> DataFrame:
    """``person_id, place, first, last`` at every phone number or address that several persons have."""
    words = F.split(F.trim(F.regexp_replace(_norm_text("name"), r"\.", " ")), " +")
    digits = F.regexp_replace(F.col("phone"), r"\(0\)|[^0-9]", "")
    phone = F.when(F.length(digits) >= 7, F.concat(F.lit("phone|"), F.regexp_replace(digits, _DIALLED_BEFORE, "")))
    address = _norm_text("address")
    places = F.array_compact(F.array(phone, F.when(address != "", F.concat(F.lit("address|"), address))))
    named = (
        person.where(F.size(words) >= 2)
        .select("person_id", F.explode(places).alias("place"), words[0].alias("first"), F.array_join(F.slice(words, 2, 100), " ").alias("last"))
    )
    return cut_lineage(_perhaps_shared(named, "place"), "match")


def _shortened(word: str) -> Column:
    """The word, and if it has at least four letters, all that are left when one is taken out."""
    length = F.length(word)
    return F.array_distinct(
        F.transform(F.sequence(F.lit(0), F.when(length >= 4, length).otherwise(0)), lambda i: F.concat(F.left(F.col(word), i - 1), F.substr(F.col(word), i + 1)))
    )


def _near_names(named: DataFrame) -> DataFrame:
    """``person_id, place, last, first`` with both names shortened, where several persons share the shortened last name.

    The rows stay where those of one place and last name met, so grouping them further moves none.
    """
    # Everyone has the whole name as a key, so one person stands for all of that name when it is compared with others.
    names = named.groupBy("place", "first", "last").agg(F.min("person_id").alias("person_id"))
    rows = names.select("person_id", "place", "first", F.explode(_shortened("last")).alias("last"))
    return _of_several(rows, "place", "last").select("person_id", "place", "last", F.explode(_shortened("first")).alias("first"))


def _of_several(rows: DataFrame, *columns: str) -> DataFrame:
    """The rows whose ``columns`` another person has too, with the first such person as ``hub``."""
    alike = Window.partitionBy(*columns)
    return rows.withColumns({"hub": F.min("person_id").over(alike), "_last": F.max("person_id").over(alike)}).where("hub < _last").drop("_last")


def _name_keys(named: DataFrame) -> DataFrame:
    """``person_id, kind, key`` for whole names at a place, and for those that an abbreviated one may stand for."""
    whole = named.select("person_id", F.lit("near_name").alias("kind"), F.concat_ws("|", "place", "first", "last").alias("key"))
    full = F.when(F.length("first") > 1, F.col("first"))
    initials = named.withColumn("key", F.concat_ws("|", "place", F.left("first", F.lit(1)), "last"))
    initials = initials.join(initials.where(F.length("first") == 1).select("key").distinct(), "key", "left_semi")
    clear = initials.groupBy("key").agg(F.min(full).alias("a"), F.max(full).alias("b")).where("a = b")
    return whole.unionByName(initials.join(clear, "key", "left_semi").select("person_id", F.lit("initial").alias("kind"), "key"))


def near_name_keys(person: DataFrame) -> DataFrame:
    """``person_id, kind, key`` for names at a shared phone or address that may be misspelt or abbreviated."""
    named = _named(person)
    near = _near_names(named).select("person_id", F.lit("near_name").alias("kind"), F.concat_ws("|", "place", "first", "last").alias("key"))
    return near.unionByName(_name_keys(named)).distinct()


def _perhaps_shared(rows: DataFrame, *columns: str) -> DataFrame:
    """The rows whose ``columns`` another person has too.

    Only hashes are counted, so that long texts aren't sent twice; a row without a partner may stay.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*columns))
    shared = hashed.groupBy("_hash").agg(F.min("person_id").alias("_a"), F.max("person_id").alias("_b")).where("_a < _b")
    return hashed.join(shared, "_hash", "left_semi").drop("_hash")


def duplicate_persons(t: Tables) -> DataFrame:
    """``person_id, match_id, persons, matched_on`` for persons in a group of two or more.

    ``match_id`` is the smallest person_id of the group, ``persons`` its size,
    and ``matched_on`` the kinds of key that tie this person to the others.
    """
    named = _named(t.person)
    keys = cut_lineage(_perhaps_shared(match_keys(t.person).unionByName(_name_keys(named)), "kind", "key"), "match")
    # A key is known by the first person who has it, so that many keys of the same persons become one.
    shared = keys.groupBy("kind", "key").agg(F.min("person_id").alias("hub"), F.max("person_id").alias("_last")).where("hub < _last")
    near = _of_several(_near_names(named), "place", "last", "first").select("person_id", "hub", F.lit("near_name").alias("kind"))
    edges = cut_lineage(keys.join(shared, ["kind", "key"]).select("person_id", "hub", "kind").unionByName(near).distinct(), "match")
    links = edges.select("person_id", "hub").distinct()
    labels = cut_lineage(edges.select("person_id").distinct().withColumn("label", F.col("person_id")), "match")
    while True:
        per_key = links.join(labels, "person_id").groupBy("hub").agg(F.min("label").alias("_kl"))
        per_person = links.join(per_key, "hub").groupBy("person_id").agg(F.min("_kl").alias("_pl"))
        new = labels.join(per_person, "person_id", "left").select(
            "person_id", F.least("label", F.coalesce("_pl", "label")).alias("label")
        )
        new = cut_lineage(new, "match")
        changed = new.join(labels, ["person_id", "label"], "left_anti").count()
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("persons"))
    reasons = edges.groupBy("person_id").agg(F.concat_ws(",", F.array_sort(F.collect_set("kind"))).alias("matched_on"))
    return (
        labels.join(sizes, "label")
        .where(F.col("persons") >= 2)
        .join(reasons, "person_id")
        .select("person_id", F.col("label").alias("match_id"), "persons", "matched_on")
    )
