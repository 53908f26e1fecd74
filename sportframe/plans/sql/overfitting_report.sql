with b as (select run, arg_min(epoch, (val_loss, epoch)) as be, min(val_loss) as bv, arg_max(loss, epoch) as fl, arg_max(val_loss, epoch) as fv, count(*) as n
  from fit_history group by run)
select run, n::bigint as epochs, be::int as best_epoch, bv as best_val_loss, fl as final_loss, fv as final_val_loss, fv - fl as final_gap from b
