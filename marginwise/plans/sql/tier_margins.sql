SELECT * EXCLUDE (tier) FROM tier_margin_union WHERE tier = 'Top-performing vendors'
