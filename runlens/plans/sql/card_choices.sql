SELECT run_id, act, floor, player_idx, (generate_subscripts(state.card_choices, 1) - 1)::INT AS choice_idx,
       unnest(state.card_choices).card.id AS card_id, unnest(state.card_choices).was_picked AS was_picked
FROM states
