WITH RECURSIVE uses AS (
    SELECT DISTINCT
        customer_id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email
    FROM (SELECT customer_id, email FROM source_customers UNION SELECT customer_id, customer_email FROM stg_events)
), links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM uses a
    JOIN uses b USING (email)
    WHERE email <> '' AND a.customer_id <> 'cust_guest' AND b.customer_id <> 'cust_guest'
), reach AS (
    SELECT customer_id, customer_id AS reached FROM uses
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size FROM reach GROUP BY customer_id
