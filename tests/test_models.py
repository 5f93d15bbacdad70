"""Accuracy on held-out data, and proof that no model sees the outcome that it predicts."""

from datetime import date, timedelta
from functools import reduce
from random import Random
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from funnelhouse.inputs import Inputs
from funnelhouse.models import (
    agreement,
    forecast,
    lead_score,
    linkage,
    media_mix,
    propensity,
    queries,
    segments,
)
from funnelhouse.models.logistic import LogisticModel
from funnelhouse.periods import DEFAULT_RUN_DATE, Period
from tests.compare import assert_rows, data_folder, run_reference_query, sorted_rows
from tests.rows import ad_spend_row, enrolment, event, create_inputs, lead, write_inputs


def area_under_roc(outcomes: pd.Series, scores: pd.Series) -> float:
    positives = outcomes.sum()
    return (scores.rank()[outcomes].sum() - positives * (positives + 1) / 2) / (
        positives * (~outcomes).sum()
    )


@pytest.fixture(scope="module")
def larger_folder():
    return data_folder("sf0.1")


def test_logistic_regression_recovers_known_odds(spark):
    rows = spark.range(80_000).selectExpr(
        "id % 2 = 1 AS flag", "id % 8 IN (0, 1, 3, 5) AS won"
    )
    model = LogisticModel.fit(
        rows, {"flag": F.col("flag"), "constant": F.lit(0)}, F.col("won")
    )
    assert (model.intercept, model.weights["flag"]) == pytest.approx(
        (np.log(1 / 3), np.log(9)), abs=0.01
    )


def test_one_outcome_gives_a_constant_score(spark):
    features = {"id": F.col("id")}
    model = LogisticModel.fit(spark.range(8), features, F.lit(False))
    assert_rows(spark.range(2).select(model.probability(features)), [(0.1,), (0.1,)])


def test_lead_scores_rank_held_out_leads(spark, larger_folder):
    scored = queries.lead_conversion_score(spark, larger_folder).toPandas()
    leads = run_reference_query(larger_folder, "lead_conversions").to_pandas()
    leads = leads.query("'2025-02-01' <= first_touch_ts < '2025-03-01'")
    assert len(scored) == scored.email_hash.nunique() == len(leads)
    assert (
        scored.converted_30d.sum()
        == (leads.converted_ts - leads.first_touch_ts <= timedelta(days=30)).sum()
    )
    assert area_under_roc(scored.converted_30d, scored.score) >= 0.68
    assert scored.score.mean() == pytest.approx(scored.converted_30d.mean(), abs=0.03)


def test_lead_scores_ignore_what_happens_after_the_first_touch(spark, sample_folder):
    inputs = Inputs(spark, sample_folder)
    february = Period.month_before(DEFAULT_RUN_DATE)

    def scores(enrolments, leads):
        scored = lead_score.score_leads(
            enrolments,
            leads,
            Period.ending(date(2024, 12, 31), 365),
            february,
            DEFAULT_RUN_DATE,
        )
        return scored.select("email_hash", "score")

    later = inputs.leads().withColumns(
        {"dt_lead": F.col("dt_lead") + timedelta(seconds=1), "phone_e164": F.lit("+1")}
    )
    unaware = inputs.enrolments().where(F.col("inscricao_dt") < february.first)
    assert sorted_rows(scores(unaware, inputs.leads().union(later))) == sorted_rows(
        scores(inputs.enrolments(), inputs.leads())
    )


def test_every_domain_moves_the_score_however_rare(spark, tmp_path):
    addresses = [f"p{n}@d{domain}.example" for domain in range(50) for n in range(12)]
    rare = [f"p{n}@rare.example" for n in range(6)]
    touches = [lead("2024-10-01", address) for address in addresses + rare]
    touches += [
        lead("2025-02-04", f"new@{domain}.example")
        for domain in ("rare", "unseen", "d1")
    ]
    applications = [
        enrolment(1, "2024-10-02", address) for address in addresses[::50] + rare
    ]
    folder = write_inputs(tmp_path, crm_leads=touches, crm_enrolments=applications)
    scores = queries.lead_conversion_score(spark, folder).join(
        Inputs(spark, folder).leads(), "email_hash"
    )
    assert [
        row.email_normalized[4:-8] for row in scores.orderBy("score").collect()
    ] == ["d1", "unseen", "rare"]


def test_propensity_ranks_held_out_visitors(spark, larger_folder):
    scored = queries.visitor_purchase_propensity(spark, larger_folder).toPandas()
    events = (
        run_reference_query(larger_folder, "channel_events")
        .to_pandas()
        .dropna(subset="user_pseudo_id")
    )

    def visitors(rows, first, last):
        return set(rows[rows.event_date.between(first, last)].user_pseudo_id)

    cutoff = date(2025, 3, 17)
    orders = events[events.is_order]
    prospects = visitors(events, date(2025, 2, 16), cutoff) - visitors(
        orders, date.min, cutoff
    )
    assert sorted(scored.user_pseudo_id) == sorted(prospects)
    assert set(scored[scored.purchased_14d].user_pseudo_id) == prospects & visitors(
        orders, cutoff, DEFAULT_RUN_DATE
    )
    assert area_under_roc(scored.purchased_14d, scored.score) >= 0.85


def test_propensity_ignores_events_after_the_cutoff(spark, sample_folder):
    events = Inputs(spark, sample_folder).events()
    cutoff = date(2025, 3, 17)
    blind, seeing = (
        sorted_rows(propensity.score_visitors(rows, cutoff).drop("purchased_14d"))
        for rows in (events.where(F.col("event_date") <= cutoff), events)
    )
    assert blind == seeing


@pytest.mark.parametrize("scale, worst_ratio", [("sf0.01", 1.15), ("sf0.1", 0.9)])
def test_the_forecast_holds_up_against_the_baseline_without_seeing_ahead(
    spark, scale, worst_ratio
):
    folder = data_folder(scale)
    last_known = date(2025, 3, 9)
    result = queries.enrolment_forecast(spark, folder)
    rows = result.toPandas()
    assert (rows.forecast - rows.actual).abs().sum() <= worst_ratio * (
        rows.baseline - rows.actual
    ).abs().sum()

    enrolments = (
        run_reference_query(folder, "enrolments_backfill")
        .to_pandas()
        .fillna({"brand_name": "Unknown"})
    )
    daily = enrolments.groupby(["brand_name", "inscricao_dt"]).size()
    recent = enrolments[
        enrolments.inscricao_dt.between(date(2025, 2, 10), last_known)
    ].brand_name.value_counts()
    ahead = Period.ending(date(2025, 3, 23), 14)
    expected = [
        (brand, day, int(daily.get((brand, day), 0)), n / 28)
        for brand, n in recent.items()
        for day in ahead
    ]
    assert_rows(result.drop("forecast"), expected)

    past = Inputs(spark, folder).enrolments().where(F.col("inscricao_dt") <= last_known)
    assert sorted_rows(
        forecast.forecast_enrolments(past, last_known).drop("actual")
    ) == sorted_rows(result.drop("actual"))


def test_segments_explain_most_of_the_spread(spark, sample_folder):
    visitors = (
        queries.visitor_segments(spark, sample_folder)
        .toPandas()
        .set_index("user_pseudo_id")
        .sort_index()
    )
    events = run_reference_query(sample_folder, "channel_events").to_pandas()
    names = [
        "session_start",
        "page_view",
        "generate_lead",
        "begin_checkout",
        "purchase",
    ]
    segment = visitors.pop("segment")
    assert (
        visitors.to_numpy()
        == pd.crosstab(events.user_pseudo_id, events.event_name)[names].to_numpy()
    ).all()

    points = np.log1p(visitors)
    within = points - points.groupby(segment).transform("mean")
    overall = points - points.mean()
    assert set(segment) == set(range(6))
    assert (within**2).to_numpy().sum() <= 0.35 * (overall**2).to_numpy().sum()


def test_equal_visitors_share_one_segment(spark, tmp_path):
    folder = write_inputs(
        tmp_path,
        ga_events=[
            event("scroll", "2025-03-01", visitor) for visitor in ("a", "", None)
        ],
    )
    assert_rows(
        queries.visitor_segments(spark, folder).select("user_pseudo_id", "segment"),
        [("a", 0), ("", 0)],
    )


def test_rare_heavy_visitors_among_many_points_get_a_segment(spark):
    crowd = spark.range(2500).selectExpr(
        "array(id % 50 / 50, id DIV 50 / 50) AS point", "2 AS count"
    )
    points = crowd.union(
        spark.range(3).selectExpr("array(double(500 + id), 500D)", "1")
    )
    assert max(segments.fit_centroids(points, 3)) == [501, 500]
    with pytest.warns(RuntimeWarning, match="not settled"):
        segments.fit_centroids(crowd, 3, max_passes=1)


def test_match_weights_are_recovered_from_a_known_mixture():
    of_matches = np.array([0.1, 0, 0.1, 0.8])
    by_chance = np.array([0.997, 0, 0.002, 0.001])
    pairs = 1e5 * reduce(np.multiply.outer, [of_matches] * 3) + 1e9 * reduce(
        np.multiply.outer, [by_chance] * 3
    )
    learned = agreement.MatchWeights.fit(pairs)
    assert learned.prior == pytest.approx(np.log2(1e-4), abs=0.01)
    assert learned.by_field[0] == pytest.approx(
        np.log2([0.1 / 0.997, 1, 50, 800]), abs=0.01
    )


def test_linkage_finds_disguised_people_and_leaves_strangers_and_relatives_alone(
    spark, tmp_path
):
    # The people are made up for the test. Enrolments from 400 on share no usable exact key with their lead.
    random = Random(7)
    touches, applications = [], []
    for key in range(700):
        first, last, other = (
            "".join(random.choices(ascii_lowercase, k=7)) for _ in range(3)
        )
        name = f"{first} {last}a"
        email = f"{first}.{key}@mail.example"
        phone = f"119{random.randrange(10**8):08}"
        if key < 600:
            touches.append(
                lead(
                    "2025-01-01",
                    "none@mail.example" if key % 10 == 2 else email,
                    phone,
                    name,
                )
            )
        disguises = [
            (f"x{email}", None, name),
            (email.replace("mail.", "work."), f"55{phone}", None),
            ("none@mail.example", f"+55 {phone}", f"{first} de {last}á".upper()),
            (None, phone[3:], f"{first} {last}"),
            (email.replace("@", ""), f"219{key:08}", name),
        ]
        applications.append(
            enrolment(
                key,
                "2025-02-01",
                *((email, phone, name) if key < 400 else disguises[key % 5]),
            )
        )
        if key < 30:
            relative = (f"{other}@mail.example", f"55{phone}", f"{other} {last}")
            applications.append(enrolment(1000 + key, "2025-02-01", *relative))
    applications.append(enrolment(None, "2025-02-01"))

    inputs = create_inputs(
        spark, tmp_path, crm_leads=touches * 2, crm_enrolments=applications
    )
    lead_of = dict(inputs.leads().select("phone_digits", "lead_sk").collect())
    expected = [
        (str(key), lead_of[touches[key]["celular"]], 1) for key in range(400, 600)
    ]
    links = linkage.link_records(inputs.enrolments(), inputs.leads())
    assert_rows(links.select("business_key", "lead_sk", "tied_leads"), expected)


def test_linkage_recovers_exact_matches_that_were_hidden_from_it(spark, sample_folder):
    inputs = Inputs(spark, sample_folder)
    is_hidden = F.col("email_is_valid") & (F.col("email_hash") < "5")
    # The address moves to the hash column, where it matches nothing and comes back with the link.
    disguise = {
        "email_hash": F.col("email_normalized"),
        "email_normalized": F.lit(""),
        "phone_hash": F.lit("hidden"),
    }
    enrolments = inputs.enrolments().withColumns(
        {
            name: F.when(is_hidden, value).otherwise(F.col(name))
            for name, value in disguise.items()
        }
    )
    links = linkage.link_records(enrolments, inputs.leads()).where(
        "phone_hash = 'hidden'"
    )

    person = (
        run_reference_query(sample_folder, "contact_identity_clusters")
        .to_pandas()
        .set_index("contact_key")
        .cluster_id
    )
    leads = (
        run_reference_query(sample_folder, "keyed_contacts")
        .to_pandas()
        .dropna(subset="lead_sk")
    )
    person_of_lead = dict(
        zip(
            leads.lead_sk,
            leads.email_key.map(person).fillna(leads.phone_key.map(person)),
        )
    )
    hidden = {
        f"e:{row.email_hash}"
        for row in enrolments.where("phone_hash = 'hidden'").collect()
    }
    findable = hidden & set(leads.email_key) & set(person.index)
    linked = {
        f"e:{row.email_hash}": person_of_lead[row.lead_sk] for row in links.collect()
    }
    right = {key for key, found in linked.items() if found == person.get(key)}
    assert (
        len(right) >= 0.9 * len(linked)
        and len(right & findable) >= 0.85 * len(findable) > 50
    )


@pytest.fixture(scope="module")
def hard_links(spark, tmp_path_factory):
    # The people are made up for the test. The first 300 teach the model what matches look like.
    random, touches, applications = Random(8), [], []

    def person(key: int, email: str, name: str, applies_as: tuple | None) -> None:
        touches.append(lead("2025-01-01", email, f"119{key:08}", name))
        if applies_as:
            applications.append(enrolment(key, "2025-02-01", *applies_as))

    def word() -> str:
        return "".join(random.choices(ascii_lowercase, k=8))

    for key in range(300):
        email, name = f"{word()}@d{key % 40}.example", f"{word()} {word()}"
        person(key, email, name, (email, f"119{key:08}", name))
    for key in range(400, 425):
        person(
            key,
            f"maria@m{key}.example",
            name := f"maria {word()}",
            (f"maria@m{key}.example", None, name),
        )
    for key in range(500, 560):
        person(
            key,
            f"{word()}@d0.example",
            "joao silva",
            (None, f"55119{key:08}", "João Silva") if key == 500 else None,
        )
    for key, name in {600: "ulisses quimera", 601: "Иван Петров", 602: "李明"}.items():
        person(
            key, f"{word()}@d0.example", name, (None, f"55119{key:08}", name.upper())
        )
    person(
        700, "slip@rare.example", "rita rara", ("sliprare.example", None, "rita rara")
    )
    for key in (800, 801):
        person(
            key,
            f"twin@d{key}.example",
            "tomas twin",
            ("twin@d0.example", None, "tomas twin") if key == 800 else None,
        )
    touches.append(
        lead("2025-01-02", "second@d1.example", "11900000600", "ulisses quimera")
    )

    inputs = create_inputs(
        spark,
        tmp_path_factory.mktemp("linkage"),
        crm_leads=touches,
        crm_enrolments=applications,
    )
    links = linkage.link_records(
        inputs.enrolments(), inputs.leads(), min_probability=0.01
    )
    return {int(link.business_key): link for link in links.collect()}


def test_an_exact_address_is_an_exact_key_however_common_its_mailbox(hard_links):
    assert set(hard_links) == {500, 600, 601, 602, 700, 800}


def test_a_common_name_weighs_less_than_a_rare_one(hard_links):
    assert hard_links[500].match_weight < hard_links[601].match_weight - 3


def test_names_in_other_scripts_and_slips_on_rare_domains_compare(hard_links):
    assert (
        hard_links[601].name_agreement
        == hard_links[602].name_agreement
        == hard_links[700].email_agreement
        == "same"
    )


def test_only_ties_between_different_people_halve_the_probability(hard_links):
    assert (hard_links[800].tied_leads, hard_links[800].tied_people) == (2, 2)
    assert hard_links[800].match_probability <= 0.5
    assert (hard_links[600].tied_leads, hard_links[600].tied_people) == (2, 1)
    assert hard_links[600].match_probability > 0.9


def test_rare_contacts_stay_out_of_the_cube_and_link_as_they_would_in_it(
    spark, tmp_path, monkeypatch
):
    # The people are made up for the test. They share names, mailboxes and numbers, some with few and some with many.
    random = Random(9)
    touches = []
    applications = []
    cells = []
    for key in range(240):
        name = f"ana {random.choice('bcd')}ima{ascii_lowercase[key % 26]}"
        word = random.randrange(300)
        email = [
            f"maria@m{key}.example",
            f"box{word}@mail.example",
            f"--@m{word % 9}.example",
            None,
        ][key % 4]
        phone = [f"{11 + key // 3}955555555", f"119{word:08}", None][key % 3]
        touches.append(lead("2025-01-01", email, phone, name if key % 7 else None))
        typed = (
            (email, phone)
            if key < 100
            else (email and email.replace("@", " @"), phone and f"55{phone}")
        )
        applications.append(
            enrolment(key, "2025-02-01", *typed, name if key % 11 else None)
        )
    inputs = create_inputs(
        spark, tmp_path, crm_leads=touches, crm_enrolments=applications
    )

    def counting_join(rows, lookup, *arguments, join=linkage.adaptive_join):
        if "first" in lookup.columns:
            cells.append(lookup.count())
        return join(rows, lookup, *arguments)

    monkeypatch.setattr(linkage, "adaptive_join", counting_join)
    links = sorted_rows(
        linkage.link_records(inputs.enrolments(), inputs.leads(), min_probability=0)
    )
    assert len(links) > 100 and cells[0] < 5 * len(touches)
    monkeypatch.setattr(linkage, "RARE_LEADS", 0)
    assert_rows(
        linkage.link_records(inputs.enrolments(), inputs.leads(), min_probability=0),
        links,
    )


def test_the_media_mix_beats_weekday_means_on_held_out_days(spark, larger_folder):
    rows = queries.media_mix_model(spark, larger_folder).toPandas()
    days = rows.groupby("funnel_date").agg(
        actual=("actual", "first"), predicted=("contribution", "sum")
    )
    overview = (
        run_reference_query(larger_folder, "marketing_funnel_daily")
        .to_pandas()
        .set_index("funnel_date")
    )
    assert days.actual.to_dict() == overview.enrolments.to_dict()
    known, later = days[:-14], days[-14:]
    weekday_means = later.index.map(date.weekday).map(
        known.actual.groupby(date.weekday).mean()
    )
    assert (later.predicted - later.actual).abs().sum() <= 0.8 * (
        later.actual - weekday_means
    ).abs().sum()

    spend = run_reference_query(larger_folder, "priced_spend").to_pandas()
    assert (
        len(rows) == 90 * (1 + spend.channel.nunique(dropna=False))
        and (rows.contribution >= 0).all()
    )
    assert rows.cost_brl.sum() == pytest.approx(
        spend[spend.spend_date.isin(days.index)].cost_brl.sum()
    )


def test_the_media_mix_finds_one_channel_among_many_and_ignores_later_enrolments(
    spark, tmp_path
):
    random = Random(9)
    period = Period.ending(DEFAULT_RUN_DATE, 90)
    on_air = random.sample(list(period), 30)
    spend = [ad_spend_row(day, "radio/audio", 100.0) for day in on_air] + [
        ad_spend_row(None, None, 5.0)
    ]
    spend += [
        ad_spend_row(day, f"noise{n}/cpc", 10.0)
        for n in range(300)
        for day in random.sample(list(period), 20)
    ]
    times = [
        f"{day} 12:00:00" for day in period for _ in range(12 if day in on_air else 2)
    ]
    inputs = create_inputs(
        spark,
        tmp_path,
        ad_spend=spend,
        crm_enrolments=[enrolment(*row) for row in enumerate(times)],
    )
    past = inputs.enrolments().where("inscricao_dt <= '2025-03-17'")
    rows = media_mix.decompose_enrolments(
        inputs.ad_spend(), past, period, date(2025, 3, 17)
    ).drop("actual")
    assert_rows(
        queries.media_mix_model(spark, inputs.folder).drop("actual"), sorted_rows(rows)
    )
    credited = (
        rows.groupBy("component", "channel")
        .agg(F.round(F.sum("contribution")).alias("n"))
        .where("n > 0")
    )
    assert_rows(credited, [("baseline", None, 180.0), ("spend", "radio/audio", 300.0)])


@pytest.mark.parametrize("tables", ["empty_folder", "messy_folder"])
def test_the_media_mix_always_has_a_baseline_and_finite_contributions(
    spark, request, tables
):
    rows = queries.media_mix_model(spark, request.getfixturevalue(tables)).toPandas()
    assert (rows.component == "baseline").sum() == 90 and rows.contribution.between(
        0, 1e6
    ).all()
    assert not rows.duplicated(["funnel_date", "component", "channel"]).any()
