-- Contacts whose account reference is empty, unknown or deleted.
SELECT Id, AccountId, issue FROM (
    SELECT c.Id, c.AccountId,
        CASE WHEN c.AccountId IS NULL THEN 'no_account'
             WHEN a.Id IS NULL THEN 'missing_account'
             WHEN a.IsDeleted THEN 'deleted_account' END AS issue
    FROM tgt_contact c LEFT JOIN tgt_account a ON c.AccountId = a.Id
) WHERE issue IS NOT NULL
