"""Validate models using brute-force results, their defining equations or held-out accuracy."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise, product
from statistics import fmean

import numpy as np
import pytest

from runlens.models import archetypes, nearest_deck, ratings
from runlens.models.effects import with_effect
from runlens.plans import modelling
from runlens.sources.tables import read_archive
from tests.support import made_up
from tests.support.brute_force import (
    first_state,
    floors,
    group_by_key,
    items,
    named_offers,
)
from tests.support.compare import (
    assert_same_rows,
    collect_records,
    read_parquet_records,
)


def load_solo_runs(folder, decided=True) -> list[dict]:
    runs = []
    for run in read_parquet_records(folder, "run_logs"):
        if len(players := items(run, "players")) == 1 and not (
            decided and run["win"] is None
        ):
            cards = {
                card.get("id")
                for card in items(players[0], "deck")
                if (card.get("floor_added_to_deck") or 0) > 1
            }
            runs.append(
                {
                    **run,
                    "character": players[0].get("character"),
                    "cards": frozenset(cards - {None}),
                }
            )
    return runs


def log_loss(labels, probabilities) -> float:
    return -np.log(np.where(labels, probabilities, 1 - np.array(probabilities))).mean()


def make_offer_floor(cards, picked_card) -> dict:
    offers = [
        {"card": {"id": card}, "was_picked": card == picked_card} for card in cards
    ]
    return {
        "player_stats": [
            {"card_choices": offers, "cards_gained": [{"id": picked_card}]}
        ]
    }


def test_frequent_card_sets(spark, folder):
    decks = [sorted(run["cards"]) for run in load_solo_runs(folder) if run["win"]]
    counts = Counter(
        cards
        for deck in decks
        for size in range(1, 6)
        for cards in combinations(deck, size)
    )
    expected = [
        (list(c), len(c), n, n / len(decks))
        for c, n in counts.items()
        if n >= 3 and 100 * n >= len(decks)
    ]
    assert_same_rows(modelling.frequent_card_sets(spark, folder), expected)


def test_runs_without_cards_count_towards_support(spark, tmp_path):
    decks = ["A"] * 7 + ["B"] * 6 + [""] * 687
    runs = [
        made_up.make_solo_run(run_id, True, deck) for run_id, deck in enumerate(decks)
    ]
    source = made_up.write_data_folder(tmp_path, run_logs=runs)
    assert_same_rows(modelling.frequent_card_sets(spark, source), [(["A"], 1, 7, 0.01)])


def assert_maximum_likelihood(ratings_df, folder):
    pair_counts = Counter()
    for run in load_solo_runs(folder, decided=False):
        for _, point in floors(run):
            picked = {card for _, card, was_picked in named_offers(point) if was_picked}
            pair_counts.update(
                product(picked, {card for _, card, _ in named_offers(point)} - picked)
            )
    rows = collect_records(ratings_df)
    strength = {row["card_id"]: row["strength"] for row in rows}
    wins = Counter()
    losses = Counter()
    expected_wins = Counter({card: 2 * s / (1 + s) for card, s in strength.items()})
    for (winner, loser), count in pair_counts.items():
        wins[winner] += count
        losses[loser] += count
        for card in (winner, loser):
            expected_wins[card] += (
                count * strength[card] / (strength[winner] + strength[loser])
            )
    assert len(rows) == len(wins | losses)
    for row in rows:
        assert (row["times_preferred"], row["times_passed"]) == (
            wins[row["card_id"]],
            losses[row["card_id"]],
        )
        assert expected_wins[row["card_id"]] == pytest.approx(
            row["times_preferred"] + 1, rel=1e-9
        )


def test_card_ratings_solve_the_likelihood_equations(spark, folder):
    assert_maximum_likelihood(modelling.card_preference_ratings(spark, folder), folder)


def test_ratings_raise_on_non_convergence(spark, odd_folder, monkeypatch):
    monkeypatch.setattr(ratings, "_MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        modelling.card_preference_ratings(spark, odd_folder)


def test_skill_ratings_solve_the_penalized_likelihood_equations(spark, folder):
    rows = {
        (row["factor"], row["value"]): row
        for row in collect_records(modelling.player_skill_ratings(spark, folder))
    }
    run_counts = Counter()
    wins = Counter()
    expected_wins = Counter()
    for run in load_solo_runs(folder):
        factors = {"base": "all", "profile": run["profile_id"]} | {
            key: run[key] for key in ("character", "ascension")
        }
        if None not in factors.values():
            effects = [(factor, str(value)) for factor, value in factors.items()]
            odds = math.prod(rows[effect]["odds_ratio"] for effect in effects)
            run_counts.update(effects)
            wins.update(effects * run["win"])
            expected_wins.update(dict.fromkeys(effects, odds / (1 + odds)))
    for effect, row in rows.items():
        assert (row["runs"], row["wins"]) == (run_counts[effect], wins[effect])
        assert wins[effect] - expected_wins[effect] == pytest.approx(
            math.log(row["odds_ratio"]), abs=1e-9
        )


def test_effects_are_estimated_out_of_fold_per_key(spark, no_broadcasts):
    df = spark.range(10_000).selectExpr(
        "id AS run_id", "string(id DIV 2) AS card", "double(id) AS outcome"
    )
    effects_df = with_effect(df, "effect", "outcome", prior=1, by=["card"])
    assert_same_rows(
        effects_df.select("run_id", "effect"), [(n, (n ^ 1) / 2) for n in range(10_000)]
    )


def test_state_win_chance(spark, folder):
    transitions = []
    for run in load_solo_runs(folder):
        player_states = [(act, first_state(point)) for act, point in floors(run)]
        valid_states = [
            (act, s)
            for act, s in player_states
            if s.get("current_hp") is not None and (s.get("max_hp") or 0) > 0
        ]
        binned_states = [
            (act, min(max(10 * s["current_hp"] // s["max_hp"], 0), 9))
            for act, s in valid_states
        ]
        transitions += pairwise([*binned_states, run["win"]])
    transition_counts = {
        state: Counter(next_states)
        for state, next_states in group_by_key(transitions).items()
    }
    win_prob = dict.fromkeys(transition_counts, 0.0) | {True: 1.0, False: 0.0}
    for _ in range(2000):
        for state, counts in transition_counts.items():
            win_prob[state] = (
                sum(
                    win_prob[next_state] * count for next_state, count in counts.items()
                )
                / counts.total()
            )
    result_df = modelling.state_win_chance(spark, folder)
    assert_same_rows(
        result_df,
        [
            (*state, counts.total(), win_prob[state])
            for state, counts in transition_counts.items()
        ],
    )
    assert result_df.filter("win_chance = 0").count() == sum(
        win_prob[state] == 0 for state in transition_counts
    )


def test_win_driver_model_minimizes_the_penalized_loss(spark, folder):
    samples = []
    for run in load_solo_runs(folder):
        early_floors = [point for _, point in floors(run)][:10]
        if len(floors(run)) > 10:
            hp, max_hp, gold = map(
                first_state(early_floors[-1]).get,
                ("current_hp", "max_hp", "current_gold"),
            )
            if None not in (run["ascension"], hp, max_hp, gold) and max_hp > 0:
                elites = sum(
                    point.get("map_point_type") == "elite" for point in early_floors
                )
                cards_gained = sum(
                    len(items(first_state(point), "cards_gained"))
                    for point in early_floors
                )
                samples.append(
                    [
                        run["win"],
                        1,
                        run["ascension"],
                        hp / max_hp,
                        gold / 100,
                        elites,
                        cards_gained,
                    ]
                )
    labels, features = np.hsplit(np.array(samples, float).reshape(-1, 7), [1])
    weights = np.zeros(6)
    penalty = np.diag([0, 1, 1, 1, 1, 1])
    for _ in range(30 if samples else 0):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * probabilities * (1 - probabilities) @ features + penalty
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels[:, 0]) + penalty @ weights
        )
    feature_names = (
        [
            "intercept",
            "ascension",
            "hp_share",
            "gold_hundreds",
            "elites",
            "cards_gained",
        ]
        if samples
        else []
    )
    rows = collect_records(modelling.win_driver_model(spark, folder))
    odds_ratios = dict(zip(feature_names, np.exp(weights), strict=False))
    assert {row["feature"]: row["odds_ratio"] for row in rows} == pytest.approx(
        odds_ratios, rel=1e-9
    )
    assert all(row["runs"] == len(samples) for row in rows)


def test_every_held_out_run_gets_a_win_probability(spark, folder):
    predictions_df = modelling.early_win_prediction(spark, folder).filter(
        "win_probability > 0 AND win_probability < 1"
    )
    held_out = [
        run
        for run in load_solo_runs(folder)
        if len(floors(run)) > 10 and run["run_id"] % 5 == 0
    ]
    assert_same_rows(
        predictions_df.select("run_id", "win"),
        [(run["run_id"], run["win"]) for run in held_out],
    )


def test_win_prediction_beats_the_base_rate_without_data_leakage(
    spark, sample_folder, tmp_path
):
    runs = [run for run in load_solo_runs(sample_folder) if len(floors(run)) > 10]
    rows = collect_records(
        modelling.early_win_prediction(
            spark, made_up.write_data_folder(tmp_path / "true", run_logs=runs)
        )
    )
    labels = [row["win"] for row in rows]
    base_rate = fmean(run["win"] for run in runs if run["run_id"] % 5)
    assert log_loss(labels, [row["win_probability"] for row in rows]) < 0.97 * log_loss(
        labels, base_rate
    )

    for run in runs:
        if run["run_id"] % 5 == 0:
            early_floors = [point for _, point in floors(run)][:10]
            run.update(
                win=not run["win"],
                map_point_history=[early_floors, [None]],
                players=[{"character": run["character"]}],
            )
    altered_df = modelling.early_win_prediction(
        spark, made_up.write_data_folder(tmp_path / "altered", run_logs=runs)
    )
    assert_same_rows(
        altered_df.drop("win"),
        [(row["run_id"], row["win_probability"]) for row in rows],
    )


def test_pick_prediction_covers_every_held_out_offer(spark, folder):
    offers = [
        (run["run_id"], floor, *offer)
        for run in load_solo_runs(folder, decided=False)
        for floor, (_, point) in enumerate(floors(run), 1)
        for offer in named_offers(point)
    ]
    rows = [
        tuple(row.values())
        for row in collect_records(modelling.card_pick_prediction(spark, folder))
    ]
    assert sorted(row[:-1] for row in rows if 0 < row[-1] < 1) == sorted(
        offer for offer in offers if offer[0] % 5 == 0
    )
    if len(rows) >= 5000:
        labels = [row[-2] for row in rows]
        base_rate = fmean(offer[-1] for offer in offers if offer[0] % 5)
        assert log_loss(labels, [row[-1] for row in rows]) < 0.93 * log_loss(
            labels, base_rate
        )


def test_pick_prediction_has_no_leakage_from_held_out_picks_or_later_floors(
    spark, sample_folder, tmp_path
):
    def predict_picks(folder_name):
        source = made_up.write_data_folder(tmp_path / folder_name, run_logs=runs)
        return (
            modelling.card_pick_prediction(spark, source)
            .filter("floor <= 6")
            .drop("was_picked")
        )

    runs = load_solo_runs(sample_folder, decided=False)[:200]
    expected = collect_records(predict_picks("true"))
    for run in runs:
        if run["run_id"] % 5 == 0 and len(floors(run)) >= 6:
            *earlier_floors, last_floor = [point for _, point in floors(run)][:6]
            for offer in items(first_state(last_floor), "card_choices"):
                offer["was_picked"] = not offer.get("was_picked")
            first_state(last_floor)["cards_gained"] = []
            run.update(
                win=not run["win"],
                map_point_history=[[*earlier_floors, last_floor]],
                players=[{}],
            )
    assert expected
    assert_same_rows(predict_picks("altered"), expected)


def test_advice_probabilities_are_calibrated_on_held_out_runs(
    spark, large_sample_folder
):
    advice_df = modelling.card_pick_advice(spark, large_sample_folder).filter(
        "held_out"
    )
    mean_residuals_df = advice_df.join(
        read_archive(spark, large_sample_folder, "win"), "run_id"
    ).selectExpr(
        "avg(int(win) - win_chance) FILTER (WHERE followed AND advice = 'pick')",
        "avg(int(win) - (win_chance - gain_over_skip)) FILTER (WHERE skipped)",
    )
    assert list(mean_residuals_df.first()) == pytest.approx([0, 0], abs=0.04)


def test_advice_recommends_an_offered_card_or_skipping(spark, folder):
    offered_cards = {
        (run["run_id"], floor): {card for _, card, _ in named_offers(point)}
        for run in load_solo_runs(folder, decided=False)
        for floor, (_, point) in enumerate(floors(run), 1)
        if named_offers(point)
    }
    rows = collect_records(modelling.card_pick_advice(spark, folder))
    assert sorted((row["run_id"], row["floor"]) for row in rows) == sorted(
        offered_cards
    )
    for row in rows:
        assert row["card_id"] in (
            offered_cards[row["run_id"], row["floor"]]
            if row["advice"] == "pick"
            else {None}
        )
        assert 0 <= row["gain_over_skip"] < row["win_chance"] < 1


def test_advice_recovers_synthetic_card_synergies(spark, tmp_path):
    """The synthetic runs win more often when they add OIL to FIRE, SNOW to ICE, or nothing to STONE."""
    rng = random.Random(4)
    best_pick = {"FIRE": "OIL", "ICE": "SNOW", "STONE": None}
    choices = [
        (rng.choice(list(best_pick)), rng.choice(list(best_pick.values())))
        for _ in range(3000)
    ]
    runs = [
        made_up.make_solo_run(
            run_id,
            rng.random() < (0.8 if best_pick[first] == second else 0.2),
            map_point_history=[
                [
                    make_offer_floor(best_pick, first),
                    make_offer_floor(["OIL", "SNOW"], second),
                ]
            ],
        )
        for run_id, (first, second) in enumerate(choices)
    ]
    advice_df = modelling.card_pick_advice(
        spark, made_up.write_data_folder(tmp_path, run_logs=runs)
    ).filter("floor = 2")
    expected = [
        (run_id, best_pick[first], best_pick[first] == second)
        for run_id, (first, second) in enumerate(choices)
    ]
    assert_same_rows(advice_df.select("run_id", "card_id", "followed"), expected)


def assert_good_archetypes(clustered_df, folder):
    runs = {
        run["run_id"]: run
        for run in load_solo_runs(folder)
        if run["character"] is not None and len(run["cards"]) >= 8
    }
    rows = collect_records(clustered_df)
    assert_same_rows(
        clustered_df.select("run_id", "character"),
        [(i, run["character"]) for i, run in runs.items()],
    )
    for group_rows in group_by_key(
        (row["character"], runs[row["run_id"]] | row) for row in rows
    ).values():
        decks, labels = [row["cards"] for row in group_rows], np.array(
            [row["archetype"] for row in group_rows]
        )
        vectors = np.array(
            [
                [(card in deck) / math.sqrt(len(deck)) for card in set().union(*decks)]
                for deck in decks
            ]
        )
        assert set(labels) == set(range(min(3, len(set(decks)))))
        assert len(set(zip(decks, labels, strict=True))) == len(set(decks))
        for row, vector in zip(group_rows, vectors, strict=True):
            cluster_mask = labels == row["archetype"]
            assert row["distance"] == pytest.approx(
                ((vector - vectors[cluster_mask].mean(0)) ** 2).sum(), abs=1e-9
            )
            assert row["archetype_win_rate"] == pytest.approx(
                np.array([r["win"] for r in group_rows])[cluster_mask].mean()
            )
        assert (
            sum(row["distance"] for row in group_rows)
            <= 0.94 * ((vectors - vectors.mean(0)) ** 2).sum() + 1e-9
        )


def test_deck_archetypes(spark, folder):
    assert_good_archetypes(modelling.deck_archetypes(spark, folder), folder)


def test_kmeans_keeps_one_deck_to_avoid_an_empty_cluster(spark):
    labels = {"ABCD": 0, "ABCE": 0, "WXYZ": 1, "WXYV": 1, "ABCDE": 2, "VWXYZ": 2}
    rows = [
        ("KNIGHT", n, list(cards), 1, label)
        for n, (cards, label) in enumerate(labels.items())
    ]
    decks_df = spark.createDataFrame(
        rows,
        "character string, deck_id long, cards array<string>, runs long, archetype int",
    )
    assert_same_rows(
        archetypes.run_kmeans(decks_df, 3).select("deck_id", "archetype"),
        enumerate([0, 0, 1, 1, 2, 1]),
    )


def test_archetypes_with_few_distinct_decks(spark, tmp_path):
    decks = [("ONE", "ABCDEFGH")] * 4 + [
        (character, "ABCDEFG" + card)
        for character in ("TWO", "THREE")
        for card in "HHHHHI"
    ]
    decks.append(("THREE", "ABCDEFGHI"))
    runs = [
        made_up.make_solo_run(n, n % 2 == 0, deck, character)
        for n, (character, deck) in enumerate(decks)
    ]
    source = made_up.write_data_folder(tmp_path, run_logs=runs)
    assert_good_archetypes(modelling.deck_archetypes(spark, source), source)


def check_similarity_gaps(matches_df, folder) -> list[float]:
    """Validate the matches and return each one's Jaccard similarity gap to the exact nearest neighbour."""
    runs = {
        run["run_id"]: run
        for run in load_solo_runs(folder)
        if run["character"] is not None and run["cards"]
    }
    winning_runs = group_by_key(
        (run["character"], run) for run in runs.values() if run["win"]
    )
    rows, gaps = collect_records(matches_df), []
    expected_ids = [
        run_id
        for run_id, run in runs.items()
        if not run["win"] and run["character"] in winning_runs
    ]
    assert sorted(row["run_id"] for row in rows) == sorted(expected_ids)
    for row in rows:
        cards, character = (
            runs[row["run_id"]]["cards"],
            runs[row["run_id"]]["character"],
        )
        similarity = {
            run["run_id"]: len(cards & run["cards"]) / len(cards | run["cards"])
            for run in winning_runs[character]
        }
        assert (row["character"], row["similarity"]) == (
            character,
            similarity[row["match_run_id"]],
        )
        gaps.append(max(similarity.values()) - row["similarity"])
    return gaps


def test_nearest_deck_search_is_exact_when_decks_fit_in_one_block(spark, folder):
    assert not any(
        check_similarity_gaps(modelling.nearest_winning_deck(spark, folder), folder)
    )


@pytest.mark.parametrize(("orderings", "block_size"), [(32, 3), (6, 25)])
def test_nearest_deck_search_accuracy_with_multiple_blocks(
    spark, sample_folder, many_chunks, orderings, block_size
):
    matches_df = nearest_deck.nearest_winning_deck(
        read_archive(spark, sample_folder), orderings, block_size
    )
    gaps = check_similarity_gaps(matches_df, sample_folder)
    assert fmean(gap <= 0.05 for gap in gaps) >= 0.9


def test_tampered_runs_are_flagged_as_outliers(spark, sample_folder, tmp_path):
    runs = read_parquet_records(sample_folder, "run_logs")
    # Inject two synthetic anomalies: an unexplained gold balance and a floor history repeated ten times.
    high_gold_run, long_run = [
        run for run in runs if run["win"] and len(floors(run)) == 45
    ][:2]
    first_state(floors(high_gold_run)[20][1])["current_gold"] = 1_000_000
    long_run["map_point_history"] = long_run["map_point_history"] * 10
    scored_df = modelling.unusual_runs(
        spark, made_up.write_data_folder(tmp_path, run_logs=runs)
    )
    rows = {row["run_id"]: row for row in collect_records(scored_df)}
    assert (
        rows[high_gold_run["run_id"]]["is_unusual"]
        and "gold" in rows[high_gold_run["run_id"]]["signal"]
    )
    assert (
        rows[long_run["run_id"]]["is_unusual"]
        and "floors" in rows[long_run["run_id"]]["signals"]
    )
    assert fmean(row["is_unusual"] for row in rows.values()) < 0.1


@pytest.mark.parametrize("edited", [1, 20, 50])
def test_tampering_is_flagged_regardless_of_frequency(spark, tmp_path, edited):
    """Generate 1,000 runs whose gold balances reconcile, then inflate the final balance in some of them."""
    rng = random.Random(5)
    discrepancies = [1, 10, 1000, *[1_000_000] * edited]

    def make_history(discrepancy):
        gains = [rng.randrange(30) for _ in range(rng.randrange(2, 45))]
        states = [
            {"current_gold": sum(gains[:floor]), "gold_gained": gain}
            for floor, gain in enumerate(gains, 1)
        ]
        states[-1]["current_gold"] += discrepancy
        return [[{"player_stats": [state]} for state in states]]

    histories = map(make_history, discrepancies + [0] * (1000 - len(discrepancies)))
    runs = [
        made_up.make_solo_run(n, True, map_point_history=history)
        for n, history in enumerate(histories)
    ]
    rows = collect_records(
        modelling.unusual_runs(
            spark, made_up.write_data_folder(tmp_path, run_logs=runs)
        ).orderBy("run_id")
    )
    assert [row["is_unusual"] for row in rows] == [False] + [True] * (
        len(discrepancies) - 1
    ) + [False] * (1000 - len(discrepancies))
    assert all(
        smaller["score"] < larger["score"] for smaller, larger in pairwise(rows[:4])
    )


def test_every_run_gets_an_outlier_score(spark, folder):
    scored_df = (
        modelling.unusual_runs(spark, folder).filter("score >= 0").select("run_id")
    )
    assert_same_rows(
        scored_df,
        [(run["run_id"],) for run in read_parquet_records(folder, "run_logs")],
    )
