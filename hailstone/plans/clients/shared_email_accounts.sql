WITH account AS (
    SELECT lower(trim(email, ' ')) AS mailbox, client_id, count(request_id) AS requests
    FROM client LEFT JOIN ride USING (client_id)
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY mailbox) AS accounts,
       first(client_id) OVER (PARTITION BY mailbox ORDER BY requests DESC, client_id)
           AS main_client_id
FROM account
WHERE mailbox <> ''
QUALIFY accounts > 1
