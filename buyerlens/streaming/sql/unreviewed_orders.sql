WITH answers AS (
    SELECT order_id, review_answer_timestamp AS answered
    FROM clean_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL
)
SELECT *
FROM (
    SELECT DISTINCT order_id, order_delivered_customer_date AS delivered_at, delivered_at + INTERVAL 14 DAY AS due_at
    FROM clean_orders
    WHERE order_id IS NOT NULL AND order_status = 'delivered'
) delivery
WHERE due_at < (SELECT max(answered) FROM answers)
  AND NOT EXISTS (SELECT 1 FROM answers WHERE answers.order_id = delivery.order_id AND answered <= due_at)
