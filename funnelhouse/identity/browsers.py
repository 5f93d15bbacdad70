"""Cross-device identity stitching: browsers are linked through the accounts that signed in on them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.events import VISITOR_ID, has_visitor
from funnelhouse.operators.components import connected_components
from funnelhouse.operators.skew import lookup_join
from funnelhouse.session import materialise

# Node prefixes prevent collisions between browser ids and account ids.
BROWSER_PREFIX, ACCOUNT_PREFIX = "b:", "a:"


def stitch_browsers(events: DataFrame) -> DataFrame:
    """Return each browser with its ``identity_id`` and that identity's browser and account counts.

    The ``identity_id`` is the smallest browser id in the connected component.
    """
    sign_ins = events.filter(has_visitor()).select(
        F.concat(F.lit(BROWSER_PREFIX), VISITOR_ID).alias("a"),
        F.concat(F.lit(ACCOUNT_PREFIX), "user_id").alias("b"),
    )
    sign_ins = materialise(sign_ins.distinct(), "sign-ins")
    is_browser = F.col("node").startswith(BROWSER_PREFIX)
    browser_id = F.substr("node", F.lit(len(BROWSER_PREFIX) + 1))

    components = connected_components(sign_ins.dropna())
    identities = components.groupBy("component").agg(
        F.min(F.when(is_browser, browser_id)).alias("identity_id"),
        F.count_if(is_browser).alias("browsers"),
        F.count_if(~is_browser).alias("accounts"),
    )
    linked_browsers = lookup_join(
        components.filter(is_browser), identities, ["component"]
    )
    return (
        sign_ins.select(F.col("a").alias("node"))
        .distinct()
        .join(linked_browsers, "node", "left")
        .select(
            browser_id.alias(VISITOR_ID),
            F.coalesce("identity_id", browser_id).alias("identity_id"),
            F.coalesce("browsers", F.lit(1)).alias("browsers"),
            F.zeroifnull("accounts").alias("accounts"),
        )
    )
