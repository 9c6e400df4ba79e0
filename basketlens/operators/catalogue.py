"""Catalogue maintenance: merging the corrections feed into the product table.

Every field merges independently: the newest non-null value of a field over a
product's revisions (ordered by revised_at, then revision_id) wins, otherwise
the base listing's value stays.  A "last non-null by order" is a max over a
struct whose first field is the order key, so the merge is one grouped
aggregate, partial-aggregated and independent of input order.

The stored catalogue keeps, beside each value, the revision that set it.  A later
delivery therefore merges in without the earlier ones, in whatever order they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIELDS = ["product_name", "price", "category"]


def base_listings(products: DataFrame) -> DataFrame:
    """One listing per product id: highest price (null lowest), then smallest name,
    then smallest category, nulls last.  One aggregate: the min of an ordering struct."""
    key = F.struct(
        F.col("price").isNull().alias("no_price"),
        (-F.col("price")).alias("neg_price"),
        F.col("product_name").isNull().alias("no_name"),
        F.col("product_name").alias("name"),
        F.col("category").isNull().alias("no_category"),
        F.col("category").alias("cat"),
        F.col("price").alias("p"))
    return (products.groupBy("product_id").agg(F.min(key).alias("w"))
            .select("product_id", F.col("w.name").alias("product_name"),
                    F.col("w.p").alias("price"), F.col("w.cat").alias("category")))


def catalogue_state(products: DataFrame, revisions: DataFrame) -> DataFrame:
    """What is known of each product of either table.

    ``base`` is its listing (null if it has none); ``rev_<field>`` is the newest revision
    that set the field, as ``t, id, v``; ``updated_at`` is the latest revised_at.
    """
    newest = [F.max(F.when(F.col(f).isNotNull(), F.struct(F.col("revised_at").alias("t"), F.col("revision_id").alias("id"),
                                                          F.col(f).alias("v")))).alias(f"rev_{f}") for f in FIELDS]
    revised = (revisions.dropDuplicates(["revision_id"]).groupBy("product_id")
               .agg(*newest, F.max("revised_at").alias("updated_at")))
    listed = base_listings(products).select("product_id", F.struct(*FIELDS).alias("base"))
    return listed.join(revised, "product_id", "full_outer")


def merge_states(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """The state after a delivery: the later listing and, per field, the newest revision of both."""
    both = stored.withColumn("turn", F.lit(0)).unionByName(delivered.withColumn("turn", F.lit(1)))
    return (both.groupBy("product_id")
            .agg(F.max_by("base", F.when(F.col("base").isNotNull(), F.col("turn"))).alias("base"),
                 *[F.max(f"rev_{f}").alias(f"rev_{f}") for f in FIELDS], F.max("updated_at").alias("updated_at")))


def current_catalogue(state: DataFrame) -> DataFrame:
    """product_id, product_name, price, category, updated_at of a catalogue state."""
    field = {f: F.coalesce(F.col(f"rev_{f}.v"), F.col(f"base.{f}")) for f in FIELDS}
    return state.select("product_id", field["product_name"].alias("product_name"),
                        field["price"].cast("decimal(10,2)").alias("price"), field["category"].alias("category"), "updated_at")


def upsert_catalogue(products: DataFrame, revisions: DataFrame) -> DataFrame:
    """product_id, product_name, price, category, updated_at after applying revisions.

    Products only in the revisions are inserted with their revised fields.
    """
    return current_catalogue(catalogue_state(products, revisions))


def catalogue_versions(products: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per product, its price and category after each change, oldest first.

    ``versions`` holds ``since, price, category``; a listed product's first version has no
    ``since``: it held from the start.  One row per product, as long as its own revisions.
    """
    fields = ["price", "category"]
    listed = base_listings(products).select("product_id", F.lit(None).cast("timestamp_ntz").alias("since"),
                                            F.lit(None).cast("long").alias("revision_id"), *fields)
    revised = (revisions.dropDuplicates(["revision_id"])
               .select("product_id", F.col("revised_at").alias("since"), "revision_id", *fields))
    so_far = Window.partitionBy("product_id").orderBy("since", "revision_id").rowsBetween(Window.unboundedPreceding, 0)
    steps = listed.unionByName(revised).select(
        "product_id", "since", "revision_id", *[F.last(f, ignorenulls=True).over(so_far).alias(f) for f in fields])
    # The last step of each moment counts.
    moments = steps.groupBy("product_id", "since").agg(F.max(F.struct("revision_id", *fields)).alias("step"))
    version = F.struct("since", F.col("step.price").cast("decimal(10,2)").alias("price"), "step.category")
    return moments.groupBy("product_id").agg(F.array_sort(F.collect_list(version)).alias("versions"))


def price_as_of_purchase(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """``lines`` with the price and category that held at ``purchased_at``, and the amount.

    One row per line.  Lines of a much bought product stay where they are if the versions are
    small enough to be broadcast, and are split by adaptive execution if not.
    """
    held = F.filter("versions", lambda v: v["since"].isNull() | (v["since"] <= F.col("purchased_at")))
    priced = lines.join(versions, "product_id", "left").withColumn("held", F.try_element_at(held, F.lit(-1)))
    return priced.select(*lines.columns, "held.price", "held.category",
                         (F.col("items") * F.col("held.price")).cast("decimal(38,2)").alias("amount"))
