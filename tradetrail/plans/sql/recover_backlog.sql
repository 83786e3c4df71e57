-- uses: dequeue_committed
SELECT * REPLACE ('pending' AS status), d.status != 'pending' AS was_reset FROM dequeue_committed d
