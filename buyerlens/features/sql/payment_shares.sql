WITH paid AS (
    SELECT customer_unique_id, kind, sum(micros) AS whole,
           sum(micros * (payment_type IS NOT DISTINCT FROM kind)::INT) AS part
    FROM (
        SELECT *, (payment_value::TEXT::DECIMAL(28, 6) * 1000000)::HUGEINT AS micros,
               unnest(['credit_card', 'boleto', 'voucher', 'debit_card']) AS kind
        FROM attach_payments
    )
    GROUP BY ALL
), shares AS (
    SELECT *,
           sign(part) * sign(whole) * ((20000 * abs(part) + abs(whole)) // nullif(2 * abs(whole), 0)) / 10000 AS portion
    FROM paid
)
SELECT customer_unique_id,
       max(portion) FILTER (kind = 'credit_card') AS credit_card_share,
       max(portion) FILTER (kind = 'boleto') AS boleto_share,
       max(portion) FILTER (kind = 'voucher') AS voucher_share,
       max(portion) FILTER (kind = 'debit_card') AS debit_card_share
FROM shares
GROUP BY ALL
