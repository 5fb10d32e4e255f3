SELECT customer_unique_id,
       (200 * sum(payment_installments) + sign(sum(payment_installments)) * count(payment_installments))
           // nullif(2 * count(payment_installments), 0) / 100 AS avg_installments,
       max(payment_installments)::BIGINT AS max_installments
FROM attach_payments
GROUP BY ALL
