"""Row transforms for building dirty retail test data at scale.

Each transform is a projection over any keyed table: every random choice is
a keyed draw (``basketry.functions.draws``) of a seed, a purpose tag and the
row key, so a table gets the same values on any partitioning and reruns are
reproducible.  Lookups (countries, products, mail hosts, name lexicon) are
small tables: lists to draw from by weight become literal CASE expressions,
the others are equi-joins, such as the name lexicon's on (locale, kind, index).

No transform shuffles the input table except those that need a global
row number (unique ids over repeated rows, exact samples, dense parent
indexes), which use ``dense_index``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.dates import mixed_birth_date, strict_iso_date
from basketry.functions.draws import below, chance, uniform, weighted_choice
from basketry.functions.keys import dense_index, id_from_index
from basketry.functions.money import round_half_up
from basketry.operators.countries import fold, label_forms

# Birth-date text formats and their weights in percent, most common first.
DATE_FORMATS = ["yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy", "yyyy/MM/dd", "dd-MM-yyyy"]
DATE_FORMAT_WEIGHTS = [50, 25, 15, 5, 5]
# Share of each optional customer column that keeps its value.
FILL_RATES = {"country": 0.95, "date_of_birth": 0.50, "email": 0.80, "mobile_phone_number": 0.75}
# Quantity 1 to 5 weights in percent.
QUANTITY_WEIGHTS = [50, 25, 15, 7, 3]
# Sales period of generated orders, both ends included.
SALES_START, SALES_END = date(2023, 1, 1), date(2025, 2, 25)

# QWERTY letter rows; neighbouring keys are derived from them by position.
KEYBOARD_ROWS = ["qwertyuiop", "asdfghjkl", "zxcvbnm"]

# Syllables for invented mailbox names that are unrelated to the person.
MAILBOX_SYLLABLES = ["ka", "lo", "mi", "ra", "ten", "vo", "zu", "bel", "dor", "fin", "gal", "hum",
                     "jor", "kel", "mar", "nor", "pel", "quin", "ros", "sil", "tam", "ul", "ver", "wen"]


def keyboard_neighbours() -> dict[str, str]:
    """Letter -> the letters next to it on a staggered QWERTY keyboard:
    left and right in its row, the two touching keys above and below."""
    pos = {ch: (r, c) for r, row in enumerate(KEYBOARD_ROWS) for c, ch in enumerate(row)}
    out = {}
    for ch, (r, c) in pos.items():
        cells = [(r, c - 1), (r, c + 1), (r - 1, c), (r - 1, c + 1), (r + 1, c - 1), (r + 1, c)]
        near = [KEYBOARD_ROWS[rr][cc] for rr, cc in cells
                if 0 <= rr < len(KEYBOARD_ROWS) and 0 <= cc < len(KEYBOARD_ROWS[rr])]
        out[ch] = "".join(near)
    return out


def _map_literal(d: dict[str, str]) -> Column:
    items = []
    for k, v in d.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def _small(df: DataFrame, limit: int = 1_000_000) -> list:
    """Rows of a lookup that becomes part of the plan; its size is checked."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError("lookup too large to inline")
    return rows


# ---------------------------------------------------------------------------
# ids


def assign_unique_ids(df: DataFrame, seed: int, prefix: str = "", key_offset: int = 0,
                      name: str = "new_id") -> DataFrame:
    """Every row (repeats kept) gets its own 10-character A-Z0-9 id after ``prefix``.

    Rows are numbered densely in an order fixed by a keyed hash of their
    contents (ties broken by the contents; exact repeats are interchangeable),
    and the number goes through the id bijection, so ids never repeat and the
    same input gives the same (row, id) pairs on any partitioning.
    """
    cols = df.columns
    h = F.xxhash64(F.lit(seed), F.lit("unique-id"), *[F.col(c) for c in cols])
    ranked = dense_index(df.withColumn("_h", h), ["_h", *cols], "_idx")
    return ranked.withColumn(name, id_from_index(F.col("_idx"), seed, key_offset, prefix)).drop("_h", "_idx")


# ---------------------------------------------------------------------------
# weighted categories, names, countries


def assign_weighted_category(df: DataFrame, key: str, values: list, weights: list[float],
                             seed: int, name: str, tag: str | None = None) -> DataFrame:
    """Add ``name`` drawn from normalised weights, keyed by ``key``."""
    u = uniform(seed, tag or f"category:{name}", key)
    return df.withColumn(name, weighted_choice(values, weights, u))


def indexed_lexicon(lexicon: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(locale, kind, idx, value) and (locale, kind, size) of a name lexicon."""
    distinct = lexicon.select("locale", "kind", "value").distinct()
    w = Window.partitionBy("locale", "kind").orderBy("value")
    indexed = distinct.withColumn("idx", F.row_number().over(w) - 1)
    sizes = distinct.groupBy("locale", "kind").agg(F.count(F.lit(1)).alias("size"))
    return indexed, sizes


def assign_localized_names(people: DataFrame, profiles: DataFrame, lexicon: DataFrame, seed: int,
                           key: str = "customer_id", country: str = "true_country") -> DataFrame:
    """Add locale, first_name and last_name drawn from the locale's lexicon
    (en_US when the country is NULL or has no profile)."""
    locales = profiles.select(F.col("country").alias(country), "locale")
    indexed, sizes = indexed_lexicon(lexicon)
    out = (people.join(locales, country, "left")
           .withColumn("locale", F.coalesce("locale", F.lit("en_US"))))
    for kind, col in (("first", "first_name"), ("last", "last_name")):
        size = sizes.where(F.col("kind") == kind).select("locale", F.col("size").alias(f"_{kind}_size"))
        pick = indexed.where(F.col("kind") == kind).select(
            "locale", F.col("idx").alias(f"_{kind}_idx"), F.col("value").alias(col))
        out = (out.join(size, "locale", "left")
               .withColumn(f"_{kind}_idx", below(F.col(f"_{kind}_size"), seed, f"name:{kind}", key))
               .join(pick, ["locale", f"_{kind}_idx"], "left")
               .drop(f"_{kind}_idx", f"_{kind}_size"))
    return out


def render_country_variants(people: DataFrame, profiles: DataFrame, seed: int,
                            key: str = "customer_id", country: str = "true_country",
                            name: str = "country_label", tag: str = "country-form") -> DataFrame:
    """Write the country as its native name, ISO code or English name, a
    third each; a missing alias falls back to English; unknown gives NULL.
    Two renderings of the same rows need different tags to differ."""
    forms = profiles.select(F.col("country").alias("_english"), "iso_code", "native_name")
    pick = below(3, seed, tag, key)
    label = (F.when(pick == 0, F.coalesce("native_name", "_english"))
             .when(pick == 1, F.coalesce("iso_code", "_english"))
             .otherwise(F.col("_english")))
    return (people.join(forms, people[country] == F.col("_english"), "left")
            .withColumn(name, label).drop("_english", "iso_code", "native_name"))


# ---------------------------------------------------------------------------
# typos


def _typo_attempt(text: Column, seed: int, tag: str, key: Column) -> Column:
    """One edit of a drawn kind at a drawn position, or the text unchanged
    when the kind's length guard fails or the key edit meets a non-letter."""
    n = F.length(text)
    kind = below(4, seed, f"{tag}:kind", key)
    at = below(F.greatest(n, F.lit(1)), seed, f"{tag}:pos", key) + 1
    at_pair = below(F.greatest(n - 1, F.lit(1)), seed, f"{tag}:pos", key) + 1
    head = F.substring(text, F.lit(1), at - 1)
    swap = F.concat(F.substring(text, F.lit(1), at_pair - 1), F.substring(text, at_pair + 1, F.lit(1)),
                    F.substring(text, at_pair, F.lit(1)), F.substring(text, at_pair + 2, n))
    delete = F.concat(head, F.substring(text, at + 1, n))
    double = F.concat(F.substring(text, F.lit(1), at), F.substring(text, at, n))
    near = F.element_at(_map_literal(keyboard_neighbours()), F.lower(F.substring(text, at, F.lit(1))))
    neighbour = F.substring(near, below(F.greatest(F.length(near), F.lit(1)), seed, f"{tag}:key", key) + 1,
                            F.lit(1))
    key_edit = F.concat(head, neighbour, F.substring(text, at + 1, n))
    return (F.when((kind == 0) & (n >= 2), swap)
            .when((kind == 1) & (n >= 3), delete)
            .when((kind == 2) & (n >= 1), double)
            .when((kind == 3) & (n >= 2) & near.isNotNull(), key_edit)
            .otherwise(text))


def typo_expr(col: str, p: float, seed: int, key: str, tag: str | None = None) -> Column:
    t = tag or f"typo:{col}"
    return F.when(chance(p, seed, t, key), _typo_attempt(F.col(col), seed, t, F.col(key))).otherwise(F.col(col))


def inject_typos(df: DataFrame, col: str, seed: int, p: float = 0.2, key: str = "customer_id") -> DataFrame:
    """With probability p, plant at most one keyboard typo in ``col``."""
    return df.withColumn(col, typo_expr(col, p, seed, key))


def with_forced_typo(df: DataFrame, col: str, seed: int, key: str, tag: str | None = None,
                     apply: Column | None = None) -> DataFrame:
    """Change every text by one typo.  The drawn edit is held in a column first,
    so that it is computed once rather than once for the test and once for the
    result.  ``apply`` limits the edit to rows where it is true."""
    t = tag or f"force:{col}"
    text = F.col(col)
    n = F.length(text)
    at = below(F.greatest(n, F.lit(1)), seed, f"{t}:double", key) + 1
    doubled = F.concat(F.substring(text, F.lit(1), at), F.substring(text, at, n))
    edited = F.when(F.col("_tried") != text, F.col("_tried")).otherwise(doubled)
    if apply is not None:
        edited = F.when(apply, edited).otherwise(text)
    return (df.withColumn("_tried", _typo_attempt(text, seed, t, F.col(key)))
            .withColumn(col, edited).drop("_tried"))


def force_typos(df: DataFrame, col: str, seed: int, key: str = "customer_id") -> DataFrame:
    """Plant exactly one typo in every non-NULL value so that it changes;
    when the drawn edit leaves the text unchanged, a character is doubled."""
    return with_forced_typo(df, col, seed, key)


# ---------------------------------------------------------------------------
# blanks, dates


def inject_nulls(df: DataFrame, seed: int, fill_rates: dict[str, float] | None = None,
                 key: str = "customer_id") -> DataFrame:
    """Keep each listed column at its fill rate, independently per column."""
    rates = fill_rates or FILL_RATES
    return df.select(*[
        F.when(chance(rates[c], seed, f"fill:{c}", key), F.col(c)).alias(c) if c in rates else F.col(c)
        for c in df.columns])


def day_between(start: date, end: date, seed: int, tag: str, key) -> Column:
    days = (end - start).days + 1
    return F.date_add(F.lit(start), below(days, seed, tag, key).cast("int"))


def assign_dates(df: DataFrame, seed: int, start: date = SALES_START, end: date = SALES_END,
                 key: str = "order_id", name: str = "order_date") -> DataFrame:
    """Add a uniformly drawn day from start to end, both included."""
    return df.withColumn(name, day_between(start, end, seed, "order-date", key))


def render_dates_expr(day: Column, seed: int, key, formats: list[str] | None = None,
                      weights: list[float] | None = None, tag: str = "date-format") -> Column:
    fmts = formats or DATE_FORMATS
    wts = weights or DATE_FORMAT_WEIGHTS
    fmt = weighted_choice(list(range(len(fmts))), wts, uniform(seed, tag, key))
    out = None
    for i, f in enumerate(fmts):
        piece = F.date_format(day, f)
        out = F.when(fmt == i, piece) if out is None else out.when(fmt == i, piece)
    return out


def render_mixed_dates(df: DataFrame, seed: int, date_col: str = "date", key: str = "order_id",
                       name: str = "date_text") -> DataFrame:
    """Write each real yyyy-MM-dd day as text in a weighted format; else NULL."""
    return df.withColumn(name, render_dates_expr(strict_iso_date(date_col), seed, key))


# ---------------------------------------------------------------------------
# emails and phones


def _clean_name(col: str) -> Column:
    return F.regexp_replace(F.lower(F.col(col)), r"[\s\-]", "")


def birth_year(text: Column) -> Column:
    """The four-digit year of a birth-date text, or NULL (dd-MM-yyyy yields none)."""
    return (F.when(text.rlike(r"^[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}$"), F.substring(text, 1, 4))
            .when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.substring(text, 7, 4)))


def email_local_part(seed: int, key: str, name: str = "name", surname: str = "surname",
                     dob: str = "date_of_birth", tag: str = "email") -> Column:
    """A mailbox name: 60% from the person's names by one of six templates,
    otherwise invented from syllables.  Only letters, digits, '.' and '_' stay."""
    first, last = _clean_name(name), _clean_name(surname)
    fi, li = F.substring(first, 1, 1), F.substring(last, 1, 1)
    year = birth_year(F.col(dob))
    two = chance(0.7, seed, f"{tag}:two-digit-year", key)
    year_part = F.when(two, F.substring(year, 3, 2)).otherwise(year)
    number = F.lpad(below(100, seed, f"{tag}:number", key).cast("string"), 2, "0")
    suffix = (F.when(year.isNotNull(), year_part)
              .when(chance(0.3, seed, f"{tag}:number-suffix", key), number)
              .otherwise(F.lit("")))
    template = below(6, seed, f"{tag}:template", key)
    base = (F.when(template == 0, F.concat_ws(".", first, last))
            .when(template == 1, F.concat(fi, last))
            .when(template == 2, F.concat(first, li))
            .when(template == 3, F.concat_ws(".", last, first))
            .when(template == 4, F.concat(fi, last, suffix))
            .otherwise(F.concat(first, suffix)))
    has_suffix = (template >= 4) & (F.length(suffix) > 0)
    padded = F.when((F.length(base) < 5) & ~has_suffix,
                    F.concat(base, (below(900, seed, f"{tag}:pad", key) + 100).cast("string"))).otherwise(base)
    derived = F.regexp_replace(padded, r"[^\p{L}\p{Nd}._]", "")
    syl = F.array(*[F.lit(s) for s in MAILBOX_SYLLABLES])
    k = len(MAILBOX_SYLLABLES)
    invented = F.concat(
        F.element_at(syl, (below(k, seed, f"{tag}:syl1", key) + 1).cast("int")),
        F.element_at(syl, (below(k, seed, f"{tag}:syl2", key) + 1).cast("int")),
        F.lit("_"),
        (below(9000, seed, f"{tag}:box", key) + 1000).cast("string"))
    use_name = chance(0.6, seed, f"{tag}:from-name", key) & F.col(name).isNotNull() & F.col(surname).isNotNull()
    return F.when(use_name, derived).otherwise(invented)


def synthesize_emails(df: DataFrame, domains: DataFrame, seed: int, key: str = "customer_id",
                      name: str = "new_email") -> DataFrame:
    """Add a plausible email: a mailbox name, '@', a host drawn by weight."""
    rows = _small(domains)
    host = weighted_choice([r.domain for r in rows], [r.weight for r in rows],
                           uniform(seed, "email:domain", key))
    return df.withColumn(name, F.concat(email_local_part(seed, key), F.lit("@"), host))


def phone_expr(code: Column, seed: int, key, tag: str = "phone") -> Column:
    """A 10-digit national number (first digit 2-9) in one of four styles."""
    digits = F.concat((below(8, seed, f"{tag}:first", key) + 2).cast("string"),
                      F.lpad(below(10 ** 9, seed, f"{tag}:rest", key).cast("string"), 9, "0"))
    a, b, c = F.substring(digits, 1, 3), F.substring(digits, 4, 3), F.substring(digits, 7, 4)
    spaced = F.concat_ws(" ", a, b, c)
    style = below(4, seed, f"{tag}:style", key)
    return (F.when(style == 0, F.concat(F.lit("+"), F.coalesce(code, F.lit("1")), F.lit(" "), spaced))
            .when(style == 1, digits)
            .when(style == 2, F.concat(F.lit("("), a, F.lit(") "), b, F.lit("-"), c))
            .otherwise(spaced))


def synthesize_phones(people: DataFrame, profiles: DataFrame, seed: int, key: str = "customer_id",
                      country: str = "true_country", name: str = "phone") -> DataFrame:
    """Add a mobile number shaped by the country's calling code (1 if unknown)."""
    codes = profiles.select(F.col("country").alias("_cc_country"), F.col("calling_code").alias("_code"))
    return (people.join(codes, people[country] == F.col("_cc_country"), "left")
            .withColumn(name, phone_expr(F.col("_code"), seed, key)).drop("_cc_country", "_code"))


# ---------------------------------------------------------------------------
# samples and duplicates


def sample_exact_split(df: DataFrame, n: int, seed: int, share: float = 0.8,
                       key: str = "customer_id") -> DataFrame:
    """Exactly min(n, rows) rows without replacement, the first floor(m * share)
    of them 'contact' and the rest 'name' (in a keyed-hash order)."""
    h = F.xxhash64(F.lit(seed), F.lit("sample"), F.col(key))
    ranked = dense_index(df.withColumn("_h", h), ["_h", key], "_rank")
    total = ranked.where(F.col("_rank") < n).count()
    contact = int(total * share)
    return (ranked.where(F.col("_rank") < n)
            .withColumn("dup_kind", F.when(F.col("_rank") < contact, "contact").otherwise("name"))
            .drop("_h", "_rank"))


def _fresh_ids(df: DataFrame, taken: DataFrame, seed: int, key_offset: int,
               name: str = "new_customer_id") -> DataFrame:
    """Unique new ids that avoid every id in ``taken``.

    Candidates come from the id bijection; a candidate equal to a taken id
    (very rare) is replaced by one from a further key range.
    """
    out = assign_unique_ids(df, seed, key_offset=key_offset, name=name)
    taken_ids = taken.select(F.col("customer_id").alias(name)).distinct()
    for attempt in range(1, 6):
        clash = out.join(taken_ids, name, "left_semi")
        if clash.limit(1).count() == 0:
            return out
        keep = out.join(taken_ids, name, "left_anti")
        redo = assign_unique_ids(clash.drop(name), seed + attempt, key_offset=key_offset + attempt * (1 << 40),
                                 name=name)
        out = keep.unionByName(redo)
    raise RuntimeError("could not draw ids clear of the existing ones")


def flip_channel(col: str = "source_id") -> Column:
    return F.when(F.col(col) == 1, 2).when(F.col(col) == 2, 1).otherwise(F.col(col))


def duplicate_by_contact(customers: DataFrame, profiles: DataFrame, seed: int,
                         key_offset: int = 1 << 41) -> DataFrame:
    """Copy each record as a contact-type duplicate: new id, other channel,
    same names, email and phone; 30% of birth dates re-rendered in a uniformly
    drawn format, 30% of country labels re-rendered as another form."""
    base = customers.select(*_CUSTOMER_COLUMNS)
    with_ids = _fresh_ids(base, customers, seed, key_offset)
    key = "customer_id"
    day = mixed_birth_date("date_of_birth")
    redo_dob = F.col("date_of_birth").isNotNull() & chance(0.3, seed, "dup:dob", key)
    rendered = render_dates_expr(day, seed, key, weights=[1, 1, 1, 1, 1], tag="dup:dob-format")
    new_dob = F.when(redo_dob & day.isNotNull(), rendered).otherwise(F.col("date_of_birth"))
    forms = label_forms(profiles).withColumnRenamed("canonical_country", "_canon")
    labelled = (with_ids.withColumn("_form", fold(F.col("country")))
                .join(forms, F.col("_form") == forms["form"], "left").drop("form", "_form"))
    variants = render_country_variants(labelled, profiles, seed, key=key, country="_canon", name="_variant",
                                       tag="dup:country-form")
    redo_country = F.col("country").isNotNull() & chance(0.3, seed, "dup:country", key)
    new_country = F.when(redo_country & F.col("_canon").isNotNull(), F.col("_variant")).otherwise(F.col("country"))
    return variants.select(
        F.col("new_customer_id").alias("customer_id"), new_country.alias("country"), "name", "surname",
        new_dob.alias("date_of_birth"), "email", "mobile_phone_number",
        flip_channel().alias("source_id"), F.col("customer_id").alias("duplicate_of"))


def duplicate_by_name(customers: DataFrame, domains: DataFrame, profiles: DataFrame, seed: int,
                      key_offset: int = 1 << 42) -> DataFrame:
    """Copy each record as a name-type duplicate: new id, other channel, half
    with a forced typo in the name or the surname, and 80% of present emails
    and phones regenerated (emails from the edited names)."""
    base = customers.select(*_CUSTOMER_COLUMNS)
    with_ids = _fresh_ids(base, customers, seed, key_offset)
    key = "customer_id"
    typo = chance(0.5, seed, "dup:typo", key)
    in_name = below(2, seed, "dup:typo-field", key) == 0
    edited = with_forced_typo(with_forced_typo(with_ids, "name", seed, key, "dup:name", typo & in_name),
                              "surname", seed, key, "dup:surname", typo & ~in_name)
    rows = _small(domains)
    host = weighted_choice([r.domain for r in rows], [r.weight for r in rows], uniform(seed, "dup:domain", key))
    new_email = F.concat(email_local_part(seed, key, tag="dup:email"), F.lit("@"), host)
    forms = label_forms(profiles).withColumnRenamed("canonical_country", "_canon")
    codes = profiles.select(F.col("country").alias("_canon"), F.col("calling_code").alias("_code"))
    coded = (edited.withColumn("_form", fold(F.col("country")))
             .join(forms, F.col("_form") == forms["form"], "left").drop("form", "_form")
             .join(codes, "_canon", "left"))
    redo_email = F.col("email").isNotNull() & chance(0.8, seed, "dup:new-email", key)
    redo_phone = F.col("mobile_phone_number").isNotNull() & chance(0.8, seed, "dup:new-phone", key)
    return coded.select(
        F.col("new_customer_id").alias("customer_id"), "country", "name", "surname", "date_of_birth",
        F.when(redo_email, new_email).otherwise(F.col("email")).alias("email"),
        F.when(redo_phone, phone_expr(F.col("_code"), seed, key, "dup:phone"))
        .otherwise(F.col("mobile_phone_number")).alias("mobile_phone_number"),
        flip_channel().alias("source_id"), F.col("customer_id").alias("duplicate_of"))


_CUSTOMER_COLUMNS = ["customer_id", "country", "name", "surname", "date_of_birth",
                     "email", "mobile_phone_number", "source_id"]


# ---------------------------------------------------------------------------
# orders and lines


def customer_channels(customers: DataFrame) -> DataFrame:
    """customer_id -> smallest non-NULL source_id (NULL if none)."""
    return customers.groupBy("customer_id").agg(F.min("source_id").alias("channel"))


def sample_foreign_keys(rows: DataFrame, parents: DataFrame, seed: int, key: str = "order_id") -> DataFrame:
    """Give every row a parent customer drawn uniformly with replacement.

    Parents are numbered densely; each row draws an index and joins on it,
    so no parent table is broadcast and no row meets more than one parent.
    """
    numbered = dense_index(customer_channels(parents), ["customer_id"], "_pidx")
    count = numbered.count()
    if count == 0:
        return (rows.withColumn("parent_id", F.lit(None).cast("string"))
                .withColumn("parent_source_id", F.lit(None).cast("int")).where(F.lit(False)))
    drawn = rows.withColumn("_pidx", below(count, seed, "parent", key))
    return (drawn.join(numbered.select("_pidx", F.col("customer_id").alias("parent_id"),
                                       F.col("channel").alias("parent_source_id")), "_pidx")
            .drop("_pidx"))


def assign_order_channel(orders: DataFrame, customers: DataFrame, seed: int, keep: float = 0.7,
                         key: str = "order_id", channel_col: str | None = None) -> DataFrame:
    """Keep the customer's sign-up channel with probability ``keep``, else draw 1 or 2."""
    if channel_col is None:
        orders = orders.join(customer_channels(customers), "customer_id", "left")
        channel_col = "channel"
    ch = F.col(channel_col)
    redraw = below(2, seed, "channel:redraw", key) + 1
    kept = chance(keep, seed, "channel:keep", key) & ch.isin(1, 2)
    return orders.withColumn("new_source_id", F.when(kept, ch).otherwise(redraw).cast("int"))


def explode_baskets(orders: DataFrame, seed: int, num_items: int | None = None,
                    key: str = "order_id") -> DataFrame:
    """One row per line stub: 1 to 10 uniformly per order, or a fixed count."""
    count = F.lit(int(num_items)) if num_items is not None else below(10, seed, "basket", key) + 1
    return (orders.where(F.col(key).isNotNull()).withColumn("_n", count.cast("int"))
            .where(F.col("_n") > 0)
            .withColumn("line_no", F.explode(F.sequence(F.lit(1), F.col("_n")))).drop("_n"))


def catalog_lookup(catalog: DataFrame) -> tuple[list, list, DataFrame]:
    """Category names and weights (positive only), and products indexed per category."""
    cats = _small(catalog.groupBy("category").agg(F.max("category_weight").alias("w")).orderBy("category"))
    products = catalog.select("category", "product", "min_price", "max_price").distinct()
    w = Window.partitionBy("category").orderBy("product", "min_price", "max_price")
    indexed = products.withColumn("_pidx", F.row_number().over(w) - 1)
    sizes = products.groupBy("category").agg(F.count(F.lit(1)).alias("_psize"))
    return ([r.category for r in cats if r.w and r.w > 0], [r.w for r in cats if r.w and r.w > 0],
            indexed.join(sizes, "category"))


def assign_products(lines: DataFrame, catalog: DataFrame, seed: int,
                    keys: tuple[str, ...] = ("batch_id", "line_no")) -> DataFrame:
    """Add category (by weight), new_product (uniform within it) and new_quantity."""
    names, weights, indexed = catalog_lookup(catalog)
    sizes = indexed.select("category", "_psize").distinct()
    picked = (lines.withColumn("category", weighted_choice(names, weights, uniform(seed, "category", *keys)))
              .join(sizes, "category")
              .withColumn("_pidx", below(F.col("_psize"), seed, "product", *keys)))
    quantity = weighted_choice([1, 2, 3, 4, 5], QUANTITY_WEIGHTS, uniform(seed, "quantity", *keys))
    return (picked.join(indexed.select("category", "_pidx", F.col("product").alias("new_product"),
                                                   "min_price", "max_price"), ["category", "_pidx"])
            .withColumn("new_quantity", quantity.cast("int"))
            .drop("_pidx", "_psize"))


def price_lines(lines: DataFrame, factors: DataFrame | None, seed: int,
                keys: tuple[str, ...] = ("batch_id", "line_no")) -> DataFrame:
    """Price product lines: a base price uniform in the product's range,
    rounded to cents, times the buyer country's factor, rounded again (at
    least 0.01); total = quantity x unit price, both DECIMAL(10,2).

    ``lines`` carries min_price, max_price and new_quantity (from
    ``assign_products``) and ``order_id``; ``factors`` maps order_id to
    price_factor (missing means 1.0).  Without ``factors`` the lines carry
    price_factor themselves.
    """
    u = uniform(seed, "price", *keys)
    base = round_half_up(F.col("min_price") + u * (F.col("max_price") - F.col("min_price")), 2)
    unit = F.greatest(round_half_up(base * F.coalesce(F.col("price_factor"), F.lit(1.0)), 2), F.lit(0.01))
    unit_dec = unit.cast("decimal(10,2)")
    return ((lines if factors is None else lines.join(factors, "order_id", "left"))
            .withColumn("unit_price", unit_dec)
            .withColumn("total_amount", (F.col("new_quantity").cast("decimal(10,0)") * F.col("unit_price"))
                        .cast("decimal(10,2)"))
            .drop("price_factor"))


def order_price_factors(orders: DataFrame, truth: DataFrame, profiles: DataFrame) -> DataFrame:
    """order_id -> price factor of its customer's true country, when the
    order's rows name one customer and every link and value is present."""
    one_buyer = (orders.where(F.col("order_id").isNotNull())
                 .groupBy("order_id")
                 .agg(F.min("customer_id").alias("customer_id"),
                      F.count_distinct("customer_id").alias("_buyers"),
                      F.count_if(F.col("customer_id").isNull()).alias("_nulls"))
                 .where((F.col("_buyers") == 1) & (F.col("_nulls") == 0)))
    factor = profiles.select(F.col("country").alias("true_country"), "price_factor")
    return (one_buyer.join(truth.select("customer_id", "true_country"), "customer_id")
            .join(factor, "true_country")
            .select("order_id", "price_factor"))


# ---------------------------------------------------------------------------
# jobs over a folder of delivered tables (seed 42)

SEED = 42


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    from basketry.sources.raw import LOOKUPS, read_delivered, read_lookup

    return read_lookup(spark, root, name) if name in LOOKUPS else read_delivered(spark, root, name)


def assign_unique_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return assign_unique_ids(_read(spark, root, "customers"), SEED)


def assign_weighted_category_job(spark: SparkSession, root: str) -> DataFrame:
    rows = _small(_read(spark, root, "email_domains"))
    return assign_weighted_category(
        _read(spark, root, "customers").select("customer_id", "batch_id"), "customer_id",
        [r.domain for r in rows], [r.weight for r in rows], SEED, "email_domain")


def assign_localized_names_job(spark: SparkSession, root: str) -> DataFrame:
    out = assign_localized_names(_read(spark, root, "customer_truth").select("customer_id", "true_country"),
                                 _read(spark, root, "country_profiles"), _read(spark, root, "name_lexicon"), SEED)
    return out.select("customer_id", "true_country", "locale", "first_name", "last_name")


def inject_typos_job(spark: SparkSession, root: str) -> DataFrame:
    return inject_typos(_read(spark, root, "customers").select("customer_id", "name", "batch_id"), "name", SEED)


def force_typos_job(spark: SparkSession, root: str) -> DataFrame:
    return force_typos(_read(spark, root, "customers").select("customer_id", "surname", "batch_id"),
                       "surname", SEED)


def inject_nulls_job(spark: SparkSession, root: str) -> DataFrame:
    return inject_nulls(_read(spark, root, "customers"), SEED)


def assign_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return assign_dates(_read(spark, root, "shop_orders"), SEED)


def render_mixed_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return render_mixed_dates(_read(spark, root, "shop_orders").select("order_id", "date", "batch_id"), SEED)


def synthesize_emails_job(spark: SparkSession, root: str) -> DataFrame:
    people = _read(spark, root, "customers").select("customer_id", "name", "surname", "date_of_birth")
    return synthesize_emails(people, _read(spark, root, "email_domains"), SEED)


def synthesize_phones_job(spark: SparkSession, root: str) -> DataFrame:
    people = _read(spark, root, "customer_truth").select("customer_id", "true_country")
    return synthesize_phones(people, _read(spark, root, "country_profiles"), SEED)


def render_country_variants_job(spark: SparkSession, root: str) -> DataFrame:
    people = _read(spark, root, "customer_truth").select("customer_id", "true_country")
    return render_country_variants(people, _read(spark, root, "country_profiles"), SEED).select(
        "customer_id", "true_country", "country_label")


def sample_exact_split_job(spark: SparkSession, root: str) -> DataFrame:
    """Picks a sixth of the ids, the share of planted duplicates in a build."""
    truth = _read(spark, root, "customer_truth").select("customer_id")
    n = truth.count() // 6
    return sample_exact_split(truth, n, SEED)


def duplicate_by_contact_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_by_contact(_read(spark, root, "customers"), _read(spark, root, "country_profiles"), SEED)


def duplicate_by_name_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_by_name(_read(spark, root, "customers"), _read(spark, root, "email_domains"),
                             _read(spark, root, "country_profiles"), SEED)


def sample_foreign_keys_job(spark: SparkSession, root: str) -> DataFrame:
    orders = _read(spark, root, "shop_orders").select("order_id", "batch_id")
    return sample_foreign_keys(orders, _read(spark, root, "customers"), SEED)


def assign_order_channel_job(spark: SparkSession, root: str) -> DataFrame:
    orders = _read(spark, root, "shop_orders").select("order_id", "customer_id", "batch_id")
    return assign_order_channel(orders, _read(spark, root, "customers"), SEED).select(
        "order_id", "customer_id", "batch_id", "new_source_id")


def explode_baskets_job(spark: SparkSession, root: str) -> DataFrame:
    return explode_baskets(_read(spark, root, "shop_orders").select("order_id", "batch_id"), SEED)


def assign_products_job(spark: SparkSession, root: str) -> DataFrame:
    lines = _read(spark, root, "order_lines").select("order_id", "batch_id", "line_no")
    return assign_products(lines, _read(spark, root, "product_catalog"), SEED).select(
        "order_id", "batch_id", "line_no", "category", "new_product", "new_quantity")


def price_lines_job(spark: SparkSession, root: str) -> DataFrame:
    lines = _read(spark, root, "order_lines").select("order_id", "batch_id", "line_no")
    products = assign_products(lines, _read(spark, root, "product_catalog"), SEED)
    factors = order_price_factors(_read(spark, root, "shop_orders"), _read(spark, root, "customer_truth"),
                                  _read(spark, root, "country_profiles"))
    return price_lines(products, factors, SEED).select(
        "batch_id", "line_no", "category", "new_product", "new_quantity", "unit_price", "total_amount")
