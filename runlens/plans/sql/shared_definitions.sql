-- Runs in long form. Archived runs and distinct uploads are both versions; archived ones have no upload_id.
WITH versions AS NOT MATERIALIZED (
    SELECT *,
           players[1].character AS character,
           coalesce(len(players), 0) AS player_count,
           coalesce(len(flatten(map_point_history)), 0) AS floor_count,
           NOT win AND was_abandoned IS NOT TRUE AS died,
           CASE WHEN start_time BETWEEN 0 AND 253402300799
                THEN DATE '1970-01-01' + (start_time // 86400)::INT END AS day
    FROM (SELECT *, false AS is_delete FROM run_logs UNION ALL BY NAME SELECT DISTINCT * FROM run_uploads)
),
archive AS NOT MATERIALIZED (SELECT * FROM versions WHERE upload_id IS NULL),
uploads AS NOT MATERIALIZED (SELECT * FROM versions WHERE upload_id IS NOT NULL),
latest AS NOT MATERIALIZED (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at DESC NULLS LAST, upload_id DESC) = 1
),
solo AS NOT MATERIALIZED (SELECT * FROM archive WHERE player_count = 1),
decided AS NOT MATERIALIZED (SELECT * FROM solo WHERE win IS NOT NULL),
version_floors AS NOT MATERIALIZED (
    SELECT run_id, upload_id, act::INT AS act,
           (row_number() OVER (PARTITION BY run_id, upload_id ORDER BY act, step))::INT AS floor,
           point.map_point_type, point.player_stats, point.rooms, point.player_stats[1] AS first_state
    FROM (SELECT run_id, upload_id, act, unnest(points) AS point, generate_subscripts(points, 1) AS step
          FROM (SELECT run_id, upload_id, unnest(map_point_history) AS points,
                       generate_subscripts(map_point_history, 1) AS act
                FROM versions WHERE NOT is_delete))
),
version_states AS NOT MATERIALIZED (
    SELECT run_id, upload_id, act, floor, map_point_type, unnest(player_stats) AS state,
           (generate_subscripts(player_stats, 1) - 1)::INT AS player_idx
    FROM version_floors
    UNION ALL BY NAME
    SELECT run_id, upload_id, act, floor, map_point_type
    FROM version_floors WHERE coalesce(len(player_stats), 0) = 0
),
floors AS NOT MATERIALIZED (SELECT * EXCLUDE (upload_id) FROM version_floors WHERE upload_id IS NULL),
states AS NOT MATERIALIZED (SELECT * EXCLUDE (upload_id) FROM version_states WHERE upload_id IS NULL),
offers AS NOT MATERIALIZED (
    SELECT run_id, act, floor, offer.card.id AS card_id, offer.was_picked IS TRUE AS picked
    FROM (SELECT run_id, act, floor, unnest(first_state.card_choices) AS offer
          FROM floors SEMI JOIN solo USING (run_id))
    WHERE offer.card.id IS NOT NULL
),
drafted AS NOT MATERIALIZED (
    SELECT DISTINCT run_id, win, card.id AS card_id
    FROM (SELECT run_id, win, unnest(players[1].deck) AS card FROM decided)
    WHERE card.id IS NOT NULL AND card.floor_added_to_deck > 1
)
