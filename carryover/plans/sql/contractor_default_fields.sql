-- The Account fields the mapping sets to a fixed text for every contractor row.
SELECT 'Contractor' AS Type,
    'Mining Services' AS Industry,
    'Imported from the contractors'' register' AS Description,
    'src_contractors' AS source_table
FROM src_contractors
