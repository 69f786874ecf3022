SELECT run_id, epoch, metric, IF(isfinite(logged), logged, NULL) AS value
FROM (SELECT run_id, epoch, unnest(['train_loss', 'val_loss', 'train_acc', 'val_acc']) AS metric,
             unnest([loss, val_loss, binary_accuracy, val_binary_accuracy]) AS logged
      FROM current_epochs)
