-- The card files as typed cards.
SELECT * FROM parsed_cards
