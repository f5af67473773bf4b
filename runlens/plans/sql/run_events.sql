SELECT run_id, floor, NULL::INT AS player_idx, 'room' AS kind,
       (generate_subscripts(rooms, 1) - 1)::INT AS seq, unnest(rooms).model_id AS subject_id
FROM floors
UNION ALL
SELECT run_id, floor, player_idx, 'card_choice',
       (generate_subscripts(state.card_choices, 1) - 1)::INT, unnest(state.card_choices).card.id
FROM states
UNION ALL
SELECT run_id, floor, player_idx, 'card_gained',
       (generate_subscripts(state.cards_gained, 1) - 1)::INT, unnest(state.cards_gained).id
FROM states
