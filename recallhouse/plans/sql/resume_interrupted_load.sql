-- uses: loaded_cards
SELECT * FROM loaded_cards
