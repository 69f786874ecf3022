SELECT run_id, epoch, val_loss,
       (row_number() OVER (PARTITION BY run_id ORDER BY epoch))::INTEGER AS checkpoint_no,
       epoch = max(epoch) OVER (PARTITION BY run_id) AS is_best
FROM marked_epochs
WHERE improves
