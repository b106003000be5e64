-- The Account fields the mapping copies from the contractor register, one row per contractor row.
SELECT contractor_name AS Name, state_abbreviation AS BillingState, 'src_contractors' AS source_table
FROM src_contractors
